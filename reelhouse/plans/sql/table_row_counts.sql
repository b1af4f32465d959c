-- Rows of each stored table.
SELECT 'titles' AS tbl, count(*) AS rows FROM stored_titles
UNION ALL SELECT 'platforms', count(*) FROM stored_platforms
UNION ALL SELECT 'genre_map', count(*) FROM stored_genre_map
