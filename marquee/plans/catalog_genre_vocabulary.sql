-- Distinct genre labels of the serving catalog in binary order.
WITH {{catalog_ctes}},
pieces AS (SELECT DISTINCT trim(unnest(string_split(genres, ', ')), ' ') AS genre FROM catalog)
SELECT CAST(row_number() OVER (ORDER BY genre) AS INTEGER) AS rank, genre
FROM pieces WHERE genre <> '' AND genre <> 'Non renseigné'
