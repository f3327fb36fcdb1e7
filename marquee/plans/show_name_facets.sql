-- Distinct titles of feature rows in binary order.
WITH {{catalog_ctes}},
n AS (SELECT DISTINCT name FROM features WHERE name IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY name) AS INTEGER) AS rank, name FROM n
