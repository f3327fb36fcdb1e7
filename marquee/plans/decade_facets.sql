-- Distinct non-NULL decades of the serving catalog.
WITH {{catalog_ctes}},
d AS (SELECT DISTINCT decade FROM catalog WHERE decade IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY decade) AS INTEGER) AS rank, decade FROM d
