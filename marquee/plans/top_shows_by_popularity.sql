-- The ten most popular distinct shows of the clean rows.
WITH {{catalog_ctes}},
s AS (SELECT DISTINCT show_id, name, popularity FROM clean)
SELECT CAST(row_number() OVER (ORDER BY popularity DESC NULLS LAST, show_id) AS INTEGER) AS rank, *
FROM s ORDER BY rank LIMIT 10
