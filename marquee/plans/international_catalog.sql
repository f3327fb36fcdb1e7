-- The serving catalog with the distinct country and language labels of each show.
WITH {{catalog_ctes}},
countries AS (
  SELECT show_id, list_sort(list(DISTINCT trim(country_name, ' '))) AS countries
  FROM show_countries JOIN country_types USING (country_type_id)
  WHERE trim(country_name, ' ') <> '' GROUP BY show_id
),
languages AS (
  SELECT show_id, list_sort(list(DISTINCT trim(language_name, ' '))) AS languages
  FROM show_languages JOIN language_types USING (language_type_id)
  WHERE trim(language_name, ' ') <> '' GROUP BY show_id
)
SELECT catalog.*, coalesce(countries, []) AS countries, coalesce(languages, []) AS languages
FROM catalog LEFT JOIN countries USING (show_id) LEFT JOIN languages USING (show_id)
