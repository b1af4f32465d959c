-- Stored titles: cleaned titles in storage form that pass the schema checks, one per imdb_id
-- (films first, then lowest rank, then the remaining values).
WITH formed AS (
    SELECT imdb_id, title, content_type, year, decade, era, coalesce(is_recent, 0) AS is_recent,
           CAST(round(CAST(imdb_rating AS DECIMAL(18, 6)), 1) AS DECIMAL(3, 1)) AS imdb_rating,
           coalesce(votes, 0) AS votes,
           CAST(round(CAST(vote_weighted_score AS DECIMAL(18, 6)), 3) AS DECIMAL(8, 3)) AS vote_weighted_score,
           popularity_tier,
           CAST(round(CAST(runtime_min AS DECIMAL(18, 6)), 0) AS INTEGER) AS runtime_min,
           runtime_category, genres, genre_primary, certificate, plot, rank,
           imdb_rating AS _r, runtime_min AS _rt
    FROM clean_titles
), passing AS (
    SELECT * FROM formed
    WHERE NOT coalesce(
        imdb_id IS NULL OR title IS NULL OR content_type IS NULL OR content_type NOT IN ('movie', 'tv_show')
        OR (popularity_tier IS NOT NULL AND popularity_tier NOT IN ('High', 'Medium', 'Low'))
        OR round(CAST(_r AS DECIMAL(18, 6)), 1) NOT BETWEEN -99.9 AND 99.9
        OR year NOT BETWEEN -32768 AND 32767
        OR round(CAST(_rt AS DECIMAL(18, 6)), 0) NOT BETWEEN -32768 AND 32767
        OR rank NOT BETWEEN -32768 AND 32767, false)
)
SELECT * EXCLUDE (_r, _rt, _n) FROM (
    SELECT *, row_number() OVER (
        PARTITION BY imdb_id
        ORDER BY content_type <> 'movie', rank NULLS FIRST, title NULLS FIRST, year NULLS FIRST,
                 imdb_rating NULLS FIRST, votes NULLS FIRST, runtime_min NULLS FIRST, genres NULLS FIRST,
                 certificate NULLS FIRST, plot NULLS FIRST) AS _n
    FROM passing
) WHERE _n = 1
