-- Show records whose key is not a whole number, as stored.
WITH {{catalog_ctes}}
SELECT * EXCLUDE (key) FROM parsed WHERE key IS NULL
