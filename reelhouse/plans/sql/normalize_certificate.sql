-- Each raw certificate with its standard form and row count.
SELECT certificate,
       CASE _c WHEN 'U/A' THEN 'UA' WHEN 'NOT RATED' THEN 'Unrated' WHEN 'NR' THEN 'Unrated'
               WHEN 'UNRATED' THEN 'Unrated' ELSE _c END AS certificate_std,
       rows
FROM (
    SELECT certificate,
           upper(regexp_replace(coalesce(certificate, 'Unknown'),
                 '^[\t\n\x0b\x0c\r\x1c-\x1f\x85\p{Z}]+|[\t\n\x0b\x0c\r\x1c-\x1f\x85\p{Z}]+$', '', 'g')) AS _c,
           count(*) AS rows
    FROM title_rows GROUP BY certificate
)
