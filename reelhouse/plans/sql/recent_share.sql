-- Share of stored titles released in 2018 or later.
SELECT count(*) AS titles, sum(is_recent) AS recent_titles,
       CASE WHEN count(*) > 0 THEN {{pct(sum(is_recent); count(*))}} END AS recent_pct
FROM stored_titles
