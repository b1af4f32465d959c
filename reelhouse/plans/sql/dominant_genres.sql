-- Known genres with at least three distinct titles; films and shows counted as rows.
SELECT * FROM (
    SELECT min(genre) AS genre, count(DISTINCT imdb_id) AS title_count, {{mean(imdb_rating; 2; 1)}} AS avg_rating,
           count(*) FILTER (WHERE content_type = 'movie') AS movies,
           count(*) FILTER (WHERE content_type = 'tv_show') AS shows
    FROM stored_genre_map WHERE {{key(genre)}} <> 'unknown'
    GROUP BY {{key(genre)}}
) WHERE title_count >= 3
