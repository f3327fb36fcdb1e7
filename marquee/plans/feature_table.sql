-- One feature row per show and vote row passing the training filter.
WITH {{catalog_ctes}}
SELECT * FROM features
