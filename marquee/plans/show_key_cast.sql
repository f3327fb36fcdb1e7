-- Every raw show key with the 64-bit key it denotes.
WITH {{catalog_ctes}}
SELECT show_id AS raw_key, key AS show_id FROM parsed
