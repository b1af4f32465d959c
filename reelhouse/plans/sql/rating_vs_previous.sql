-- Each dated title's rating against the title before it in year-then-rating order.
SELECT imdb_id, year, title, CAST(imdb_rating AS DOUBLE) AS imdb_rating,
       lag(title) OVER o AS prev_title, CAST(lag(imdb_rating) OVER o AS DOUBLE) AS prev_rating,
       CAST(imdb_rating - lag(imdb_rating) OVER o AS DOUBLE) AS diff_from_prev
FROM stored_titles WHERE year IS NOT NULL
WINDOW o AS (ORDER BY year, imdb_rating DESC NULLS LAST, imdb_id)
