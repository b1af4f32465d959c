-- Stored platform rows: every cleaned offer in storage form.
SELECT imdb_id, title, content_type, platform, platform_group, monetization, presentation,
       CAST(round(CAST(imdb_rating AS DECIMAL(18, 6)), 1) AS DECIMAL(3, 1)) AS imdb_rating, year, genre_primary,
       CAST(round(CAST(vote_weighted_score AS DECIMAL(18, 6)), 3) AS DECIMAL(8, 3)) AS vote_weighted_score,
       is_recent
FROM clean_platforms
