-- Shows, votes and ratings per combination of decade, genre, status and type, subtotals included.
WITH {{catalog_ctes}},
cells AS (
  SELECT concat_ws(',', CASE WHEN grouping(decade) = 0 THEN 'decade' END,
                   CASE WHEN grouping(genre_name) = 0 THEN 'genre_name' END,
                   CASE WHEN grouping(status_name) = 0 THEN 'status_name' END,
                   CASE WHEN grouping(type_name) = 0 THEN 'type_name' END) AS grouped_by,
         decade, genre_name, status_name, type_name, count(DISTINCT show_id) AS shows,
         list(DISTINCT {'s': show_id, 'a': vote_average, 'n': vote_count}) FILTER (vote_count > 0) AS voted
  FROM clean GROUP BY CUBE (decade, genre_name, status_name, type_name)
)
SELECT grouped_by, decade, genre_name, status_name, type_name, shows,
       CAST(coalesce(list_sum(list_transform(voted, lambda v: v.n)), 0) AS BIGINT) AS votes,
       list_sum(list_transform(voted, lambda v: v.a * v.n))
         / list_sum(list_transform(voted, lambda v: CASE WHEN v.a IS NOT NULL THEN v.n END)) AS mean_rating
FROM cells WHERE shows > 0
