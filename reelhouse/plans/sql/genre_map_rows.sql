-- One genre row per non-blank token of each cleaned title's genres; 'Unknown' for none.
SELECT imdb_id, title, genre, imdb_rating, year, content_type
FROM (
    SELECT imdb_id, title, imdb_rating, year, content_type,
           unnest(CASE WHEN genres IS NULL OR genres = '' THEN ['Unknown']
                       ELSE list_filter(list_transform(string_split(genres, '|'),
                            lambda x: regexp_replace(x, '^[\t\n\x0b\x0c\r\x1c-\x1f\x85\p{Z}]+|[\t\n\x0b\x0c\r\x1c-\x1f\x85\p{Z}]+$', '', 'g')),
                            lambda x: x <> '') END) AS genre
    FROM clean_titles
)
