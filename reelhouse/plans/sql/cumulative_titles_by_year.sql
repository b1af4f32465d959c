-- Titles per year with running total and running share of dated titles.
WITH y AS (SELECT year, count(*) AS titles_that_year FROM stored_titles WHERE year IS NOT NULL GROUP BY year)
SELECT year, titles_that_year, cumulative_titles,
       {{pct(cumulative_titles; sum(titles_that_year) OVER ())}} AS cumulative_pct
FROM (SELECT *, sum(titles_that_year) OVER (ORDER BY year) AS cumulative_titles FROM y)
