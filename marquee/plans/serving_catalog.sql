-- The serving catalog rolled up from the clean rows.
WITH {{catalog_ctes}}
SELECT * FROM catalog
