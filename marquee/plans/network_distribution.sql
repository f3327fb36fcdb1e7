-- Clean rows per network label, most frequent first.
WITH {{catalog_ctes}},
c AS (SELECT network_name, count(*) AS count FROM clean GROUP BY network_name)
SELECT CAST(row_number() OVER (ORDER BY count DESC, network_name ASC NULLS FIRST) AS INTEGER) AS rank, network_name, count
FROM c
