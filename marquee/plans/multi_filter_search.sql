-- Search: Drama, decade 2010, rating at least 6.0, at least 10 votes, 2 to 3 seasons; top five titles.
WITH {{catalog_ctes}},
m AS (
  SELECT * FROM catalog
  WHERE vote_count >= 10 AND contains(genres, 'Drama') AND decade = 2010 AND vote_average >= 6.0
    AND number_of_seasons BETWEEN 2 AND 3
),
best AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY name ORDER BY vote_quality DESC NULLS LAST, show_id ASC, popularity ASC NULLS LAST, vote_average ASC NULLS LAST, vote_count ASC NULLS LAST, decade ASC NULLS LAST, number_of_seasons ASC NULLS LAST, number_of_episodes ASC NULLS LAST, episode_run_time ASC NULLS LAST, status_name ASC NULLS LAST, genres ASC NULLS LAST, network ASC NULLS LAST) AS rn
    FROM m)
  WHERE rn = 1
)
SELECT CAST(row_number() OVER (ORDER BY vote_quality DESC NULLS LAST, show_id) AS INTEGER) AS rank, *
FROM best ORDER BY rank LIMIT 5
