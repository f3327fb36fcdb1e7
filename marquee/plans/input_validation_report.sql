-- Records, exact copies, bad keys, orphans and unknown lookup ids per input table.
WITH {{catalog_ctes}},
valid AS (SELECT DISTINCT key AS show_id FROM parsed WHERE key IS NOT NULL)
SELECT 'shows' AS table_name, 'records' AS "check", (SELECT count(*) FROM shows) AS rows
UNION ALL SELECT 'shows', 'exact_copies', (SELECT count(*) FROM shows) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shows))
UNION ALL SELECT 'shows', 'invalid_key', (SELECT count(*) FROM parsed WHERE key IS NULL)
UNION ALL SELECT 'shows', 'unknown_ids', (SELECT count(*) FROM shows s
    WHERE (s.status_id IS NOT NULL AND s.status_id NOT IN (SELECT status_id FROM status_types WHERE status_id IS NOT NULL))
       OR (s.type_id IS NOT NULL AND s.type_id NOT IN (SELECT type_id FROM show_types WHERE type_id IS NOT NULL)))
UNION ALL SELECT 'show_votes', 'records', (SELECT count(*) FROM show_votes)
UNION ALL SELECT 'show_votes', 'exact_copies', (SELECT count(*) FROM show_votes) - (SELECT count(*) FROM (SELECT DISTINCT * FROM show_votes))
UNION ALL SELECT 'show_votes', 'orphan_rows', (SELECT count(*) FROM show_votes WHERE show_id NOT IN (SELECT show_id FROM valid))
UNION ALL SELECT 'genres', 'records', (SELECT count(*) FROM genres)
UNION ALL SELECT 'genres', 'exact_copies', (SELECT count(*) FROM genres) - (SELECT count(*) FROM (SELECT DISTINCT * FROM genres))
UNION ALL SELECT 'genres', 'orphan_rows', (SELECT count(*) FROM genres WHERE show_id NOT IN (SELECT show_id FROM valid))
UNION ALL SELECT 'genres', 'unknown_ids', (SELECT count(*) FROM genres WHERE genre_type_id IS NOT NULL
    AND genre_type_id NOT IN (SELECT genre_type_id FROM genre_types WHERE genre_type_id IS NOT NULL))
UNION ALL SELECT 'networks', 'records', (SELECT count(*) FROM networks)
UNION ALL SELECT 'networks', 'exact_copies', (SELECT count(*) FROM networks) - (SELECT count(*) FROM (SELECT DISTINCT * FROM networks))
UNION ALL SELECT 'networks', 'orphan_rows', (SELECT count(*) FROM networks WHERE show_id NOT IN (SELECT show_id FROM valid))
UNION ALL SELECT 'networks', 'unknown_ids', (SELECT count(*) FROM networks WHERE network_type_id IS NOT NULL
    AND network_type_id NOT IN (SELECT network_type_id FROM network_types WHERE network_type_id IS NOT NULL))
UNION ALL SELECT 'air_dates', 'records', (SELECT count(*) FROM air_dates)
UNION ALL SELECT 'air_dates', 'exact_copies', (SELECT count(*) FROM air_dates) - (SELECT count(*) FROM (SELECT DISTINCT * FROM air_dates))
UNION ALL SELECT 'air_dates', 'orphan_rows', (SELECT count(*) FROM air_dates WHERE show_id NOT IN (SELECT show_id FROM valid))
