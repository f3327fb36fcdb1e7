-- Top five titles per season range, rating at least 6.0, at least 10 votes.
WITH {{catalog_ctes}},
ranges AS (SELECT * FROM (VALUES (1, 1), (2, 3), (4, 7), (8, 999)) t(min_seasons, max_seasons)),
m AS (
  SELECT c.*, r.min_seasons, r.max_seasons
  FROM catalog c JOIN ranges r ON c.number_of_seasons BETWEEN r.min_seasons AND r.max_seasons
  WHERE c.vote_count >= 10 AND c.vote_average >= 6.0
),
best AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY min_seasons, max_seasons, name
                                 ORDER BY vote_quality DESC NULLS LAST, show_id ASC, popularity ASC NULLS LAST, vote_average ASC NULLS LAST, vote_count ASC NULLS LAST, decade ASC NULLS LAST, number_of_seasons ASC NULLS LAST, number_of_episodes ASC NULLS LAST, episode_run_time ASC NULLS LAST, status_name ASC NULLS LAST, genres ASC NULLS LAST, network ASC NULLS LAST) AS rn
    FROM m)
  WHERE rn = 1
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY min_seasons, max_seasons
                               ORDER BY vote_quality DESC NULLS LAST, show_id) AS r
  FROM best
)
SELECT CAST(min_seasons AS INTEGER) AS min_seasons, CAST(max_seasons AS INTEGER) AS max_seasons,
       CAST(r AS INTEGER) AS rank, show_id, name, number_of_seasons, vote_average, vote_quality
FROM ranked WHERE r <= 5
