-- Titles per half-point rating bucket; null ratings form one bucket.
SELECT CAST(floor(imdb_rating * 2) / 2 AS DOUBLE) AS bucket_start,
       CAST(floor(imdb_rating * 2) / 2 AS DOUBLE) + 0.5 AS bucket_end, count(*) AS titles
FROM stored_titles GROUP BY 1, 2
