-- Known primary genres of stored titles with means and share of the known-genre total.
WITH g AS (
    SELECT min(genre_primary) AS genre, count(*) AS title_count, {{mean(imdb_rating; 2; 1)}} AS avg_rating,
           {{mean(vote_weighted_score; 2; 3)}} AS avg_weighted_score
    FROM stored_titles WHERE {{key(genre_primary)}} <> 'unknown'
    GROUP BY {{key(genre_primary)}}
)
SELECT *, {{pct(title_count; sum(title_count) OVER ())}} AS pct_of_total FROM g
