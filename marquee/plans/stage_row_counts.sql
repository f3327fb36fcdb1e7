-- Rows at each stage of cleaning, feature building and serving.
WITH {{catalog_ctes}}
SELECT 'shows_raw' AS stage, (SELECT count(*) FROM shows) AS rows
UNION ALL SELECT 'valid_key', (SELECT count(*) FROM parsed WHERE key IS NOT NULL)
UNION ALL SELECT 'complete', (SELECT count(*) FROM complete)
UNION ALL SELECT 'deduplicated', (SELECT count(DISTINCT show_id) FROM complete)
UNION ALL SELECT 'clean_rows', (SELECT count(*) FROM clean)
UNION ALL SELECT 'feature_groups', (SELECT count(*) FROM fgroups)
UNION ALL SELECT 'feature_rows', (SELECT count(*) FROM features)
UNION ALL SELECT 'catalog_rows', (SELECT count(*) FROM catalog)
