-- Six measures over the clean rows, every copy counting.
WITH {{catalog_ctes}},
src AS (SELECT * FROM clean)
SELECT 'popularity' AS measure, count(popularity) AS count, avg(CAST(popularity AS DOUBLE)) AS mean, stddev_samp(CAST(popularity AS DOUBLE)) AS stddev, CAST(min(popularity) AS DOUBLE) AS min, CAST(max(popularity) AS DOUBLE) AS max FROM src
UNION ALL
SELECT 'number_of_seasons' AS measure, count(number_of_seasons) AS count, avg(CAST(number_of_seasons AS DOUBLE)) AS mean, stddev_samp(CAST(number_of_seasons AS DOUBLE)) AS stddev, CAST(min(number_of_seasons) AS DOUBLE) AS min, CAST(max(number_of_seasons) AS DOUBLE) AS max FROM src
UNION ALL
SELECT 'number_of_episodes' AS measure, count(number_of_episodes) AS count, avg(CAST(number_of_episodes AS DOUBLE)) AS mean, stddev_samp(CAST(number_of_episodes AS DOUBLE)) AS stddev, CAST(min(number_of_episodes) AS DOUBLE) AS min, CAST(max(number_of_episodes) AS DOUBLE) AS max FROM src
UNION ALL
SELECT 'episode_run_time' AS measure, count(episode_run_time) AS count, avg(CAST(episode_run_time AS DOUBLE)) AS mean, stddev_samp(CAST(episode_run_time AS DOUBLE)) AS stddev, CAST(min(episode_run_time) AS DOUBLE) AS min, CAST(max(episode_run_time) AS DOUBLE) AS max FROM src
UNION ALL
SELECT 'vote_average' AS measure, count(vote_average) AS count, avg(CAST(vote_average AS DOUBLE)) AS mean, stddev_samp(CAST(vote_average AS DOUBLE)) AS stddev, CAST(min(vote_average) AS DOUBLE) AS min, CAST(max(vote_average) AS DOUBLE) AS max FROM src
UNION ALL
SELECT 'vote_count' AS measure, count(vote_count) AS count, avg(CAST(vote_count AS DOUBLE)) AS mean, stddev_samp(CAST(vote_count AS DOUBLE)) AS stddev, CAST(min(vote_count) AS DOUBLE) AS min, CAST(max(vote_count) AS DOUBLE) AS max FROM src
