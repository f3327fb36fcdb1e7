-- Clean rows per status label, most frequent first.
WITH {{catalog_ctes}},
c AS (SELECT status_name, count(*) AS count FROM clean GROUP BY status_name)
SELECT CAST(row_number() OVER (ORDER BY count DESC, status_name ASC NULLS FIRST) AS INTEGER) AS rank, status_name, count
FROM c
