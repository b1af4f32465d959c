-- Per platform group: distinct titles, mean rating and share of offer rows.
SELECT min(platform_group) AS platform, count(DISTINCT imdb_id) AS titles, {{mean(imdb_rating; 2; 1)}} AS avg_rating,
       {{pct(count(*); sum(count(*)) OVER ())}} AS share_pct
FROM stored_platforms GROUP BY {{key(platform_group)}}
