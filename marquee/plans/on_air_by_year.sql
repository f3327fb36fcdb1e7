-- Series on air and series started per year, overall (no genre) and per genre.
WITH {{catalog_ctes}},
spans AS (
  SELECT c.show_id, year(f.first_air_date) AS first_year,
         greatest(year(f.first_air_date), coalesce(year(l.last_date), 0)) AS last_year
  FROM current_rec c JOIN fad f USING (show_id)
  LEFT JOIN (SELECT show_id, max(date) AS last_date FROM air_dates WHERE is_first = 0 GROUP BY show_id) l
    USING (show_id)
  WHERE year(f.first_air_date) BETWEEN 1900 AND 2029
),
labelled AS (
  SELECT *, NULL AS genre_name FROM spans
  UNION ALL
  SELECT DISTINCT spans.*, genre_name FROM spans JOIN glinks USING (show_id) WHERE genre_name IS NOT NULL
)
SELECT CAST(y AS INTEGER) AS year, genre_name, count(*) AS on_air, count(*) FILTER (y = first_year) AS started
FROM labelled JOIN range(1900, 2030) years(y) ON y BETWEEN first_year AND last_year
GROUP BY y, genre_name
