-- Top five titles for every genre label (substring match, at least 10 votes).
WITH {{catalog_ctes}},
m AS (
  SELECT c.*, l.genre_name AS genre
  FROM catalog c JOIN genre_types l ON contains(c.genres, l.genre_name)
  WHERE c.vote_count >= 10
),
best AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY genre, name ORDER BY vote_quality DESC NULLS LAST, show_id ASC, popularity ASC NULLS LAST, vote_average ASC NULLS LAST, vote_count ASC NULLS LAST, decade ASC NULLS LAST, number_of_seasons ASC NULLS LAST, number_of_episodes ASC NULLS LAST, episode_run_time ASC NULLS LAST, status_name ASC NULLS LAST, genres ASC NULLS LAST, network ASC NULLS LAST) AS rn
    FROM m)
  WHERE rn = 1
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY genre ORDER BY vote_quality DESC NULLS LAST, show_id) AS r FROM best
)
SELECT genre, CAST(r AS INTEGER) AS rank, show_id, name, vote_count, vote_quality FROM ranked WHERE r <= 5
