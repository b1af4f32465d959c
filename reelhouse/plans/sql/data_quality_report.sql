-- One-row size and gap summary over cleaned titles, offers and genre rows.
SELECT t.*, p.platform_rows, g.genre_rows, g.distinct_genres
FROM (
    SELECT count(*) AS total_titles,
           count(*) FILTER (WHERE content_type = 'movie') AS movies,
           count(*) FILTER (WHERE content_type = 'tv_show') AS tv_shows,
           count(*) FILTER (WHERE imdb_rating IS NULL) AS missing_rating,
           count(*) FILTER (WHERE runtime_min IS NULL) AS missing_runtime,
           count(*) FILTER (WHERE genres IS NULL) AS missing_genres,
           min(year) AS min_year, max(year) AS max_year,
           CAST((2 * sum(CAST(round(imdb_rating * 1000) AS BIGINT)) + 10 * count(imdb_rating))
               // (20 * count(imdb_rating)) AS DOUBLE) / 100 AS avg_rating
    FROM clean_titles
) t, (SELECT count(*) AS platform_rows FROM clean_platforms) p,
     (SELECT count(*) AS genre_rows, count(DISTINCT genre) AS distinct_genres FROM genre_map_rows) g
