-- Per known era: counts, means and the alphabetically last title ignoring case and accents.
WITH g AS (
    SELECT {{key(era)}} AS k, min(era) AS era, count(*) AS total_titles, {{mean(imdb_rating; 2; 1)}} AS avg_rating,
           {{mean(vote_weighted_score; 2; 3)}} AS avg_weighted_score, max({{key(title)}}) AS top
    FROM stored_titles WHERE {{key(era)}} <> 'unknown' GROUP BY {{key(era)}}
)
SELECT g.era, g.total_titles, g.avg_rating, g.avg_weighted_score,
       (SELECT min(t.title) FROM stored_titles t WHERE {{key(t.era)}} = g.k AND {{key(t.title)}} = g.top) AS sample_title
FROM g
