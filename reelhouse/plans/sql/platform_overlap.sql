-- Titles that every two platforms share.
WITH offers AS (
    SELECT {{key(platform)}} AS k, platform, imdb_id FROM stored_platforms
    WHERE imdb_id <> '' AND platform <> '' AND {{key(platform)}} <> 'not available'
), labels AS (
    SELECT k, min(platform) AS label FROM offers GROUP BY 1
), carried AS (
    SELECT DISTINCT label, imdb_id FROM offers JOIN labels USING (k)
), sizes AS (
    SELECT label, count(*) AS n FROM carried GROUP BY 1
), shared AS (
    SELECT a.label AS platform_a, b.label AS platform_b, count(*) AS shared_titles
    FROM carried a JOIN carried b ON a.imdb_id = b.imdb_id AND a.label < b.label GROUP BY 1, 2
)
SELECT platform_a, platform_b, x.n AS titles_a, y.n AS titles_b, shared_titles,
       {{pct(shared_titles; x.n + y.n - shared_titles)}} AS overlap_pct
FROM shared JOIN sizes x ON x.label = platform_a JOIN sizes y ON y.label = platform_b
