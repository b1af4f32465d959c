-- The ten least-voted stored titles rated 8.5 or higher.
SELECT imdb_id, title, year, genre_primary, CAST(imdb_rating AS DOUBLE) AS imdb_rating, votes,
       CAST(vote_weighted_score AS DOUBLE) AS vote_weighted_score, content_type
FROM stored_titles WHERE imdb_rating >= 8.5 ORDER BY votes, imdb_id LIMIT 10
