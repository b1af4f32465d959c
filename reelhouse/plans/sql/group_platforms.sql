-- Trimmed provider names with their platform group and offer count.
SELECT platform,
       CASE WHEN platform IN ('Netflix', 'Amazon Prime Video', 'Disney+ Hotstar', 'Apple TV+', 'Hotstar',
                              'Not Available') THEN platform ELSE 'Other' END AS platform_group,
       count(*) AS offers
FROM (
    SELECT regexp_replace(platform, '^[\t\n\x0b\x0c\r\x1c-\x1f\x85\p{Z}]+|[\t\n\x0b\x0c\r\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS platform
    FROM offer_rows WHERE platform IS NOT NULL
)
GROUP BY platform
