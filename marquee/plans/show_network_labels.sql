-- Every show-network link with its network name.
WITH {{catalog_ctes}}
SELECT * FROM nlinks
