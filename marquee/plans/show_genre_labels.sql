-- Every show-genre link with its genre name.
WITH {{catalog_ctes}}
SELECT * FROM glinks
