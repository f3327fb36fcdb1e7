-- Shows each filter value would leave, for the decade 2010 and the most common country.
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
),
voted AS (
  SELECT show_id, decade, string_split(genres, ', ') AS genres, coalesce(countries, []) AS countries,
         coalesce(languages, []) AS languages
  FROM catalog LEFT JOIN countries USING (show_id) LEFT JOIN languages USING (show_id)
  WHERE vote_count >= 10
),
chosen AS (
  SELECT country FROM (SELECT show_id, unnest(countries) AS country FROM voted)
  GROUP BY country ORDER BY count(DISTINCT show_id) DESC, country LIMIT 1
),
facets AS (
  SELECT 'genre' AS facet, unnest(genres) AS value, show_id FROM voted
  WHERE decade = 2010 AND list_contains(countries, (SELECT country FROM chosen))
  UNION ALL
  SELECT 'decade', CAST(decade AS VARCHAR), show_id FROM voted
  WHERE list_contains(countries, (SELECT country FROM chosen))
  UNION ALL
  SELECT 'country', unnest(countries), show_id FROM voted WHERE decade = 2010
  UNION ALL
  SELECT 'language', unnest(languages), show_id FROM voted
  WHERE decade = 2010 AND list_contains(countries, (SELECT country FROM chosen))
)
SELECT facet, value, count(DISTINCT show_id) AS shows FROM facets
WHERE value IS NOT NULL AND value <> 'Non renseigné' GROUP BY facet, value
