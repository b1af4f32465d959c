-- Cleaned offers per platform group and per platform.
SELECT 'platform_group' AS level, platform_group AS value, count(*) AS cnt FROM clean_platforms GROUP BY 2
UNION ALL
SELECT 'platform' AS level, platform AS value, count(*) AS cnt FROM clean_platforms GROUP BY 2
