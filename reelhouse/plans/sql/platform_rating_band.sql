-- Distinct titles per named platform group and rating band.
WITH rated AS (
    SELECT platform_group AS platform, imdb_id, max(imdb_rating) AS r FROM stored_platforms
    WHERE imdb_id <> '' AND {{key(platform_group)}} NOT IN ('not available', 'other')
    GROUP BY 1, 2
)
SELECT platform, count(*) FILTER (r < 6) AS below_6, count(*) FILTER (r >= 6 AND r < 7) AS from_6,
       count(*) FILTER (r >= 7 AND r < 8) AS from_7, count(*) FILTER (r >= 8) AS from_8,
       count(*) FILTER (r IS NULL) AS unrated
FROM rated GROUP BY 1
