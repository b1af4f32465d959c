-- Headline KPIs of the stored titles.
SELECT count(*) AS total_titles,
       sum(CASE WHEN content_type = 'movie' THEN 1 ELSE 0 END) AS total_movies,
       sum(CASE WHEN content_type = 'tv_show' THEN 1 ELSE 0 END) AS total_shows,
       {{mean(imdb_rating; 2; 1)}} AS avg_rating,
       {{mean(runtime_min; 0; 0)}} AS avg_runtime_min,
       min(year) AS earliest_year, max(year) AS latest_year, sum(is_recent) AS titles_post_2018
FROM stored_titles
