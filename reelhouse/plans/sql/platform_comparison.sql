-- Named platforms compared by titles, means, recent titles, genre diversity and share of titles.
WITH g AS (
    SELECT min(platform_group) AS platform, count(DISTINCT imdb_id) AS total_titles,
           {{mean(imdb_rating; 2; 1)}} AS avg_rating, {{mean(vote_weighted_score; 2; 3)}} AS avg_weighted_score,
           sum(is_recent) AS recent_titles, count(DISTINCT {{key(genre_primary)}}) AS genre_diversity
    FROM stored_platforms
    WHERE platform_group IS NOT NULL AND platform_group <> ''
      AND {{key(platform_group)}} NOT IN ('not available', 'other')
    GROUP BY {{key(platform_group)}}
)
SELECT *, {{pct(total_titles; sum(total_titles) OVER ())}} AS platform_share_pct FROM g
