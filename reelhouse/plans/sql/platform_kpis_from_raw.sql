-- Named platforms compared straight from raw titles and offers (storage-form ratings).
WITH raw_platforms AS (
    SELECT * EXCLUDE (imdb_rating, vote_weighted_score),
           CAST(round(CAST(imdb_rating AS DECIMAL(18, 6)), 1) AS DECIMAL(3, 1)) AS imdb_rating,
           CAST(round(CAST(vote_weighted_score AS DECIMAL(18, 6)), 3) AS DECIMAL(8, 3)) AS vote_weighted_score
    FROM clean_platforms
), g AS (
    SELECT min(platform_group) AS platform, count(DISTINCT imdb_id) AS total_titles,
           {{mean(imdb_rating; 2; 1)}} AS avg_rating, {{mean(vote_weighted_score; 2; 3)}} AS avg_weighted_score,
           sum(is_recent) AS recent_titles, count(DISTINCT {{key(genre_primary)}}) AS genre_diversity
    FROM raw_platforms
    WHERE platform_group IS NOT NULL AND platform_group <> ''
      AND {{key(platform_group)}} NOT IN ('not available', 'other')
    GROUP BY {{key(platform_group)}}
)
SELECT *, {{pct(total_titles; sum(total_titles) OVER ())}} AS platform_share_pct FROM g
