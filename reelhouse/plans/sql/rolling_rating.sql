-- Three-title rolling mean rating in year order, overall and per type.
WITH w AS (
    SELECT imdb_id, year, title, content_type, imdb_rating,
           sum(CAST(imdb_rating * 10 AS BIGINT)) OVER o AS s_all, count(imdb_rating) OVER o AS n_all,
           sum(CAST(imdb_rating * 10 AS BIGINT)) OVER t AS s_type, count(imdb_rating) OVER t AS n_type,
           count(*) OVER (PARTITION BY year) AS titles_same_year
    FROM stored_titles WHERE year IS NOT NULL
    WINDOW o AS (ORDER BY year, imdb_id ROWS BETWEEN 2 PRECEDING AND CURRENT ROW),
           t AS (PARTITION BY content_type ORDER BY year, imdb_id ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
)
SELECT imdb_id, year, title, content_type, CAST(imdb_rating AS DOUBLE) AS imdb_rating,
       CAST((20 * s_all + n_all) // (2 * n_all) AS DOUBLE) / 100 AS rolling_3_avg_rating,
       CAST((20 * s_type + n_type) // (2 * n_type) AS DOUBLE) / 100 AS rolling_avg_by_type,
       titles_same_year
FROM w
