-- Mean rating per known primary genre and era with the change from the previous era (as text order).
WITH g AS (
    SELECT {{key(genre_primary)}} AS k, min(genre_primary) AS genre, min(era) AS era,
           CAST((20 * sum(CAST(imdb_rating * 10 AS BIGINT)) + count(imdb_rating)) // (2 * count(imdb_rating)) AS BIGINT) AS avg100,
           count(*) AS title_count
    FROM stored_titles WHERE {{key(genre_primary)}} <> 'unknown' AND {{key(era)}} <> 'unknown'
    GROUP BY {{key(genre_primary)}}, {{key(era)}}
)
SELECT genre, era, CAST(avg100 AS DOUBLE) / 100 AS avg_rating, title_count,
       CAST(lag(avg100) OVER w AS DOUBLE) / 100 AS prev_era_avg,
       CAST(avg100 - lag(avg100) OVER w AS DOUBLE) / 100 AS era_rating_change
FROM g WINDOW w AS (PARTITION BY k ORDER BY era)
