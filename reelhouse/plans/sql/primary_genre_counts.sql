-- Cleaned titles per primary genre.
SELECT genre_primary, count(*) AS cnt FROM clean_titles GROUP BY genre_primary
