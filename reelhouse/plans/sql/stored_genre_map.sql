-- Stored genre rows: every genre row of the cleaned titles in storage form.
SELECT imdb_id, title, genre, CAST(round(CAST(imdb_rating AS DECIMAL(18, 6)), 1) AS DECIMAL(3, 1)) AS imdb_rating,
       year, content_type
FROM genre_map_rows
