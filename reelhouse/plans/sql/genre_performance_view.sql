-- Per known genre token: distinct titles, mean rating, year range, distinct films and shows.
SELECT min(genre) AS genre, count(DISTINCT imdb_id) AS total_titles, {{mean(imdb_rating; 2; 1)}} AS avg_rating,
       min(year) AS oldest_year, max(year) AS newest_year,
       count(DISTINCT CASE WHEN content_type = 'movie' THEN imdb_id END) AS movies,
       count(DISTINCT CASE WHEN content_type = 'tv_show' THEN imdb_id END) AS shows
FROM stored_genre_map WHERE {{key(genre)}} <> 'unknown'
GROUP BY {{key(genre)}}
