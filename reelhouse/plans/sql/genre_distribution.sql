-- Distinct titles, mean rating and distinct films and shows per known genre token.
SELECT min(genre) AS genre, count(DISTINCT imdb_id) AS unique_titles, {{mean(imdb_rating; 2; 1)}} AS avg_rating,
       count(DISTINCT CASE WHEN content_type = 'movie' THEN imdb_id END) AS movies,
       count(DISTINCT CASE WHEN content_type = 'tv_show' THEN imdb_id END) AS shows
FROM stored_genre_map WHERE {{key(genre)}} <> 'unknown'
GROUP BY {{key(genre)}}
