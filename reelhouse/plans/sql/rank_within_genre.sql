-- Rating ranks within each known primary genre.
SELECT imdb_id, genre_primary AS genre, title, content_type, year, CAST(imdb_rating AS DOUBLE) AS imdb_rating,
       CAST(vote_weighted_score AS DOUBLE) AS vote_weighted_score,
       rank() OVER (PARTITION BY {{key(genre_primary)}} ORDER BY imdb_rating DESC NULLS LAST) AS rank_in_genre
FROM stored_titles WHERE {{key(genre_primary)}} <> 'unknown'
