-- Distinct films and shows offered per platform group.
SELECT min(platform_group) AS platform_group,
       count(DISTINCT CASE WHEN content_type = 'movie' THEN imdb_id END) AS movies,
       count(DISTINCT CASE WHEN content_type = 'tv_show' THEN imdb_id END) AS tv_shows,
       count(DISTINCT imdb_id) AS titles
FROM stored_platforms GROUP BY {{key(platform_group)}}
