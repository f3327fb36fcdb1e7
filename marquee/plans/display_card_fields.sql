-- Display values of every catalog row.
WITH {{catalog_ctes}},
r AS (
  SELECT *, CAST(round(CAST(CAST(vote_average AS VARCHAR) AS DECIMAL(38, 20)), 1) AS DOUBLE) AS rating
  FROM catalog
)
SELECT show_id, name, rating, vote_count AS votes,
       CASE WHEN decade IS NULL THEN 'N/A' ELSE CAST(decade AS VARCHAR) || 's' END AS decade_label,
       coalesce(CAST(number_of_seasons AS VARCHAR), '?') AS seasons_label,
       CASE WHEN network IS NULL OR network IN ('', 'nan') THEN 'Chaîne inconnue' ELSE network END AS network_label,
       genres,
       CASE WHEN rating >= 7 THEN 'high' WHEN rating >= 5 THEN 'middle' ELSE 'low' END AS rating_band
FROM r
