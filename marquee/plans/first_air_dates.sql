-- Earliest flagged first air date per show.
WITH {{catalog_ctes}}
SELECT * FROM fad
