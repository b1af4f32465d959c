-- All stored titles with overall, type, genre and quartile ranks.
SELECT imdb_id, title, content_type, year, era, decade, is_recent, CAST(imdb_rating AS DOUBLE) AS imdb_rating,
       votes, CAST(vote_weighted_score AS DOUBLE) AS vote_weighted_score, popularity_tier, runtime_min,
       runtime_category, genre_primary, certificate,
       rank() OVER (ORDER BY vote_weighted_score DESC NULLS LAST) AS overall_rank,
       rank() OVER (PARTITION BY content_type ORDER BY vote_weighted_score DESC NULLS LAST) AS rank_in_type,
       rank() OVER (PARTITION BY {{key(genre_primary)}} ORDER BY imdb_rating DESC NULLS LAST) AS rank_in_genre,
       ntile(4) OVER (ORDER BY imdb_rating DESC NULLS LAST, imdb_id) AS rating_quartile
FROM stored_titles
