-- Rating statistics per content type of the stored titles.
SELECT content_type, count(*) AS total, {{mean(imdb_rating; 2; 1)}} AS avg_rating,
       CAST(max(imdb_rating) AS DOUBLE) AS highest_rating, CAST(min(imdb_rating) AS DOUBLE) AS lowest_rating,
       {{mean(vote_weighted_score; 2; 3)}} AS avg_weighted_score
FROM stored_titles GROUP BY content_type
