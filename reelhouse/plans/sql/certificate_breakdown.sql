-- Titles and mean rating per certificate other than null, empty or unknown.
SELECT min(certificate) AS certificate, count(*) AS title_count, {{mean(imdb_rating; 2; 1)}} AS avg_rating
FROM stored_titles
WHERE certificate IS NOT NULL AND certificate <> '' AND {{key(certificate)}} <> 'unknown'
GROUP BY {{key(certificate)}}
