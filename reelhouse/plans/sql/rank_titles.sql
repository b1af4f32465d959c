-- Score ranks overall and per type, and rating quartiles, of the stored titles.
SELECT imdb_id, title, content_type, year, CAST(imdb_rating AS DOUBLE) AS imdb_rating, votes,
       CAST(vote_weighted_score AS DOUBLE) AS vote_weighted_score,
       rank() OVER (ORDER BY vote_weighted_score DESC NULLS LAST) AS overall_rank,
       rank() OVER (PARTITION BY content_type ORDER BY vote_weighted_score DESC NULLS LAST) AS rank_in_type,
       ntile(4) OVER (ORDER BY imdb_rating DESC NULLS LAST, imdb_id) AS rating_quartile
FROM stored_titles
