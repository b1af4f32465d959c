-- Exact interpolated 0.33 and 0.66 vote quantiles of cleaned titles.
SELECT count(*) AS n, round(quantile_cont(votes, 0.33), 6) AS q33, round(quantile_cont(votes, 0.66), 6) AS q66
FROM clean_titles
