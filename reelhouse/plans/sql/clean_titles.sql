-- Cleaned titles: first scraped row per raw (title, year, content_type), medians filled,
-- certificate standardised, derived columns added, text trimmed.
WITH ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY title, year, content_type
        ORDER BY rank, imdb_id NULLS LAST, scraped_at, imdb_rating NULLS FIRST, votes NULLS FIRST,
                 runtime_min NULLS FIRST, genres NULLS FIRST, certificate NULLS FIRST, plot NULLS FIRST) AS _rn
    FROM title_rows
), kept AS (
    SELECT * EXCLUDE (_rn) FROM ranked WHERE _rn = 1
), rating_median AS (
    SELECT median(imdb_rating) AS m FROM kept
), runtime_median AS (
    SELECT content_type, median(runtime_min) AS m FROM kept
    WHERE content_type IS NOT NULL GROUP BY content_type
), filled AS (
    SELECT k.imdb_id, k.title, k.content_type, k.year, k.rank, k.genres, k.plot, k.certificate,
           coalesce(k.votes, 0)::BIGINT AS votes,
           coalesce(k.imdb_rating, round((SELECT m FROM rating_median), 6)) AS imdb_rating,
           coalesce(k.runtime_min, round(rm.m, 6)) AS runtime_min
    FROM kept k LEFT JOIN runtime_median rm ON k.content_type = rm.content_type
), cuts AS (
    SELECT quantile_cont(votes, 0.33) AS q33, quantile_cont(votes, 0.66) AS q66 FROM filled
), certs AS (
    SELECT *, upper(regexp_replace(coalesce(certificate, 'Unknown'),
                   '^[\t\n\x0b\x0c\r\x1c-\x1f\x85\p{Z}]+|[\t\n\x0b\x0c\r\x1c-\x1f\x85\p{Z}]+$', '', 'g')) AS _c
    FROM filled
)
SELECT
    imdb_id,
    regexp_replace(title, '^[\t\n\x0b\x0c\r\x1c-\x1f\x85\p{Z}]+|[\t\n\x0b\x0c\r\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS title,
    content_type,
    year,
    CASE WHEN year IS NULL THEN 'Unknown' ELSE CAST(CAST(floor(year / 10) * 10 AS BIGINT) AS VARCHAR) || 's' END AS decade,
    CASE WHEN year IS NULL THEN 'Unknown' WHEN year >= 2020 THEN '2020s' WHEN year >= 2015 THEN '2015–2019'
         WHEN year >= 2010 THEN '2010–2014' WHEN year >= 2000 THEN '2000s' WHEN year >= 1990 THEN '1990s'
         ELSE 'Pre-1990' END AS era,
    CASE WHEN year >= 2018 THEN 1 ELSE 0 END AS is_recent,
    imdb_rating,
    votes,
    round_even(imdb_rating * log10(votes + 1) * 1000, 0) / 1000 AS vote_weighted_score,
    CASE WHEN votes >= (SELECT q66 FROM cuts) THEN 'High' WHEN votes >= (SELECT q33 FROM cuts) THEN 'Medium'
         ELSE 'Low' END AS popularity_tier,
    runtime_min,
    CASE WHEN runtime_min IS NULL THEN 'Unknown' WHEN runtime_min < 60 THEN 'Short (<1h)'
         WHEN runtime_min <= 90 THEN 'Standard (1–1.5h)' WHEN runtime_min <= 120 THEN 'Long (1.5–2h)'
         ELSE 'Epic (2h+)' END AS runtime_category,
    genres,
    CASE WHEN genres IS NULL OR genres = '' THEN 'Unknown'
         ELSE regexp_replace(split_part(genres, '|', 1),
              '^[\t\n\x0b\x0c\r\x1c-\x1f\x85\p{Z}]+|[\t\n\x0b\x0c\r\x1c-\x1f\x85\p{Z}]+$', '', 'g') END AS genre_primary,
    CASE _c WHEN 'U/A' THEN 'UA' WHEN 'NOT RATED' THEN 'Unrated' WHEN 'NR' THEN 'Unrated'
            WHEN 'UNRATED' THEN 'Unrated' ELSE _c END AS certificate,
    regexp_replace(coalesce(plot, ''), '^[\t\n\x0b\x0c\r\x1c-\x1f\x85\p{Z}]+|[\t\n\x0b\x0c\r\x1c-\x1f\x85\p{Z}]+$', '', 'g') AS plot,
    rank
FROM certs
