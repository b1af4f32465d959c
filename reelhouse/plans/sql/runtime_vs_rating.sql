-- Titles, mean rating and mean runtime per known runtime category.
SELECT min(runtime_category) AS runtime_category, count(*) AS title_count, {{mean(imdb_rating; 2; 1)}} AS avg_rating,
       {{mean(runtime_min; 0; 0)}} AS avg_runtime_min
FROM stored_titles WHERE {{key(runtime_category)}} <> 'unknown' GROUP BY {{key(runtime_category)}}
