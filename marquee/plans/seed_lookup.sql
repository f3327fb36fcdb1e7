-- The feature row standing for the most frequent feature-row title.
WITH {{catalog_ctes}},
seed AS (
  SELECT * FROM features WHERE name = (
    SELECT name FROM features WHERE name IS NOT NULL GROUP BY name ORDER BY count(*) DESC, name LIMIT 1)
  ORDER BY show_id, vote_count LIMIT 1
)
SELECT * FROM seed
