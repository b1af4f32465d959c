-- Derived columns on every raw title row (null votes count as 0).
WITH rows AS (SELECT *, coalesce(votes, 0)::BIGINT AS v FROM title_rows),
cuts AS (SELECT quantile_cont(v, 0.33) AS q33, quantile_cont(v, 0.66) AS q66 FROM rows)
SELECT imdb_id, title, content_type, year, imdb_rating, v AS votes, runtime_min, genres,
    CASE WHEN year IS NULL THEN 'Unknown' ELSE CAST(CAST(floor(year / 10) * 10 AS BIGINT) AS VARCHAR) || 's' END AS decade,
    CASE WHEN year IS NULL THEN 'Unknown' WHEN year >= 2020 THEN '2020s' WHEN year >= 2015 THEN '2015–2019'
         WHEN year >= 2010 THEN '2010–2014' WHEN year >= 2000 THEN '2000s' WHEN year >= 1990 THEN '1990s'
         ELSE 'Pre-1990' END AS era,
    CASE WHEN year >= 2018 THEN 1 ELSE 0 END AS is_recent,
    round_even(imdb_rating * log10(v + 1) * 1000, 0) / 1000 AS vote_weighted_score,
    CASE WHEN v >= (SELECT q66 FROM cuts) THEN 'High' WHEN v >= (SELECT q33 FROM cuts) THEN 'Medium' ELSE 'Low' END AS popularity_tier,
    CASE WHEN runtime_min IS NULL THEN 'Unknown' WHEN runtime_min < 60 THEN 'Short (<1h)'
         WHEN runtime_min <= 90 THEN 'Standard (1–1.5h)' WHEN runtime_min <= 120 THEN 'Long (1.5–2h)'
         ELSE 'Epic (2h+)' END AS runtime_category,
    CASE WHEN genres IS NULL OR genres = '' THEN 'Unknown'
         ELSE regexp_replace(split_part(genres, '|', 1),
              '^[\t\n\x0b\x0c\r\x1c-\x1f\x85\p{Z}]+|[\t\n\x0b\x0c\r\x1c-\x1f\x85\p{Z}]+$', '', 'g') END AS genre_primary
FROM rows
