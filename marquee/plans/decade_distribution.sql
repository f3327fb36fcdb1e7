-- Clean rows per decade, oldest first.
WITH {{catalog_ctes}},
c AS (SELECT decade, count(*) AS count FROM clean GROUP BY decade)
SELECT CAST(row_number() OVER (ORDER BY decade ASC NULLS FIRST) AS INTEGER) AS rank, decade, count FROM c
