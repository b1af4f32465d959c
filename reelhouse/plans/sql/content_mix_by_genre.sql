-- Stored films and shows per primary genre.
SELECT min(genre_primary) AS genre_primary, count(*) FILTER (WHERE content_type = 'movie') AS movies,
       count(*) FILTER (WHERE content_type = 'tv_show') AS tv_shows, count(*) AS total
FROM stored_titles GROUP BY {{key(genre_primary)}}
