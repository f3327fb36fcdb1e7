-- Distinct cleaned shows per genre label.
WITH {{catalog_ctes}}
SELECT genre_name, count(DISTINCT show_id) AS shows FROM clean WHERE genre_name IS NOT NULL GROUP BY genre_name
