-- Per stored title, the platforms that carry it and their groups.
WITH offers AS (
    SELECT imdb_id, count(DISTINCT {{key(platform)}}) AS platforms,
           string_agg(DISTINCT platform_group, '|' ORDER BY platform_group) AS platform_groups
    FROM stored_platforms
    WHERE imdb_id <> '' AND platform <> '' AND {{key(platform)}} <> 'not available'
    GROUP BY 1
)
SELECT t.imdb_id, t.title, coalesce(platforms, 0) AS platforms, coalesce(platform_groups, '') AS platform_groups
FROM stored_titles t LEFT JOIN offers o ON t.imdb_id = o.imdb_id
