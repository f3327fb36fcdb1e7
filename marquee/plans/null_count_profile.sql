-- NULL count per column of the raw show dump.
SELECT count(*) FILTER (WHERE show_id IS NULL) AS show_id, count(*) FILTER (WHERE name IS NULL) AS name,
       count(*) FILTER (WHERE overview IS NULL) AS overview, count(*) FILTER (WHERE popularity IS NULL) AS popularity,
       count(*) FILTER (WHERE number_of_seasons IS NULL) AS number_of_seasons,
       count(*) FILTER (WHERE number_of_episodes IS NULL) AS number_of_episodes,
       count(*) FILTER (WHERE eposide_run_time IS NULL) AS eposide_run_time,
       count(*) FILTER (WHERE adult IS NULL) AS adult, count(*) FILTER (WHERE status_id IS NULL) AS status_id,
       count(*) FILTER (WHERE type_id IS NULL) AS type_id, count(*) FILTER (WHERE updated_at IS NULL) AS updated_at
FROM shows
