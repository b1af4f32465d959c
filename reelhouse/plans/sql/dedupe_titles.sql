-- First scraped row per raw (title, year, content_type), compared exactly, nulls equal.
SELECT rank, imdb_id, title, year, imdb_rating, votes, content_type, runtime_min, genres,
       certificate, plot, scraped_at
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY title, year, content_type
        ORDER BY rank, imdb_id NULLS LAST, scraped_at, imdb_rating NULLS FIRST, votes NULLS FIRST,
                 runtime_min NULLS FIRST, genres NULLS FIRST, certificate NULLS FIRST, plot NULLS FIRST) AS _rn
    FROM title_rows
) WHERE _rn = 1
