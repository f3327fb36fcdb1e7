-- shows_clean: show x vote rows x genre rows x network rows.
WITH {{catalog_ctes}}
SELECT * FROM clean
