-- The current complete record of every show.
WITH {{catalog_ctes}}
SELECT * FROM current_rec
