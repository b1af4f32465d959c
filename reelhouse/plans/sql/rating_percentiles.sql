-- Percent rank of each rating within its type, with neighbouring titles in rating order.
WITH r AS (
    SELECT *, rank() OVER (PARTITION BY content_type ORDER BY imdb_rating ASC NULLS FIRST) AS rk,
           count(*) OVER (PARTITION BY content_type) AS n
    FROM stored_titles
)
SELECT imdb_id, title, content_type, year, genre_primary, CAST(imdb_rating AS DOUBLE) AS imdb_rating, votes,
       CASE WHEN n = 1 THEN 0.0 ELSE CAST((2000 * (rk - 1) + (n - 1)) // (2 * (n - 1)) AS DOUBLE) / 10 END
           AS rating_percentile,
       lag(title) OVER d AS next_lower_title, lead(title) OVER d AS next_higher_title
FROM r
WINDOW d AS (PARTITION BY content_type ORDER BY imdb_rating DESC NULLS LAST, imdb_id)
