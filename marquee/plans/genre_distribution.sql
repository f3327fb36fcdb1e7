-- Clean rows per genre label, most frequent first.
WITH {{catalog_ctes}},
c AS (SELECT genre_name, count(*) AS count FROM clean GROUP BY genre_name)
SELECT CAST(row_number() OVER (ORDER BY count DESC, genre_name ASC NULLS FIRST) AS INTEGER) AS rank, genre_name, count
FROM c
