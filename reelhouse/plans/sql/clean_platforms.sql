-- Cleaned offers joined to cleaned titles on imdb_id.
WITH offers AS (
    SELECT title, imdb_id, content_type, p AS platform,
           CASE WHEN p IN ('Netflix', 'Amazon Prime Video', 'Disney+ Hotstar', 'Apple TV+', 'Hotstar',
                           'Not Available') THEN p ELSE 'Other' END AS platform_group,
           monetization, presentation, region
    FROM (SELECT *, regexp_replace(platform,
                 '^[\t\n\x0b\x0c\r\x1c-\x1f\x85\p{Z}]+|[\t\n\x0b\x0c\r\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS p
          FROM offer_rows) WHERE p IS NOT NULL
)
SELECT coalesce(o.title, t.title) AS title, o.imdb_id, o.content_type, o.platform, o.platform_group,
       o.monetization, o.presentation, o.region, t.imdb_rating, t.year, t.genre_primary,
       t.vote_weighted_score, t.content_type AS content_type_titles, t.is_recent
FROM offers o LEFT JOIN clean_titles t ON o.imdb_id = t.imdb_id AND o.imdb_id <> ''
