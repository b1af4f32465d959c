-- Distinct titles per named platform group and known genre.
WITH carried AS (
    SELECT DISTINCT platform_group, imdb_id FROM stored_platforms
    WHERE imdb_id <> '' AND {{key(platform_group)}} NOT IN ('not available', 'other')
), labels AS (
    SELECT {{key(genre)}} AS k, min(genre) AS genre FROM stored_genre_map GROUP BY 1
), listed AS (
    SELECT DISTINCT {{key(genre)}} AS k, imdb_id FROM stored_genre_map
    WHERE imdb_id <> '' AND {{key(genre)}} <> 'unknown'
)
SELECT platform_group, genre, count(*) AS titles
FROM carried JOIN listed USING (imdb_id) JOIN labels USING (k) GROUP BY 1, 2
