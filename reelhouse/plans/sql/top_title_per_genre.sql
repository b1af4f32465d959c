-- Best-scored titles of each known primary genre, ties kept.
SELECT imdb_id, genre, title, year, imdb_rating, vote_weighted_score, content_type FROM (
    SELECT imdb_id, genre_primary AS genre, title, year, CAST(imdb_rating AS DOUBLE) AS imdb_rating,
           CAST(vote_weighted_score AS DOUBLE) AS vote_weighted_score, content_type,
           max(vote_weighted_score) OVER (PARTITION BY {{key(genre_primary)}}) AS best
    FROM stored_titles WHERE {{key(genre_primary)}} <> 'unknown'
) WHERE vote_weighted_score = best
