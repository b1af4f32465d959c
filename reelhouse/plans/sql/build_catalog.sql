-- The stored titles table built from scraped rows.
SELECT * FROM stored_titles
