-- Feature rows when only the genre flags are zero-filled before the training filter.
WITH {{catalog_ctes}},
strict AS (
  SELECT * REPLACE (
    coalesce(CASE WHEN isnan(popularity) THEN NULL ELSE popularity END, 0) AS popularity,
    coalesce(CASE WHEN isnan(vote_average) THEN NULL ELSE vote_average END, 0) AS vote_average,
    coalesce(number_of_seasons, 0) AS number_of_seasons,
    coalesce(number_of_episodes, 0) AS number_of_episodes)
  FROM fgroups
  WHERE decade IS NOT NULL AND episode_run_time IS NOT NULL AND vote_count IS NOT NULL AND adult IS NOT NULL
    AND episode_run_time >= 0 AND episode_run_time < 180 AND vote_count > 0 AND adult = 0
)
SELECT *,
       CAST(CASE WHEN number_of_seasons = 1 THEN 1 WHEN number_of_seasons <= 3 THEN 2
                 WHEN number_of_seasons <= 7 THEN 3 ELSE 4 END AS INTEGER) AS serie_length,
       vote_average * (CAST(vote_count AS DOUBLE) / (CAST(vote_count AS DOUBLE) + 100)) AS vote_quality,
       CASE WHEN number_of_seasons > 0 THEN CAST(number_of_episodes AS DOUBLE) / number_of_seasons
            ELSE 0.0 END AS content_density,
       CAST(CASE WHEN popularity >= 200 THEN 3 WHEN popularity >= 50 THEN 2 ELSE 1 END AS INTEGER) AS popularity_cat
FROM strict
