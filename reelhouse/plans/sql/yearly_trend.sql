-- Titles and mean rating per release year.
SELECT year, count(*) AS titles, {{mean(imdb_rating; 2; 1)}} AS avg_rating
FROM stored_titles WHERE year IS NOT NULL GROUP BY year
