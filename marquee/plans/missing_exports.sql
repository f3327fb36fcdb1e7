-- Shows whose latest export lies over 30 days before the newest export of any show.
WITH keyed AS (
  SELECT CASE WHEN regexp_full_match(trim(show_id, ' '), '[0-9]+') THEN TRY_CAST(trim(show_id, ' ') AS BIGINT) END AS show_id,
         updated_at
  FROM shows
)
SELECT show_id, max(updated_at) AS last_exported,
       CAST((epoch_us((SELECT max(updated_at) FROM keyed)) - epoch_us(max(updated_at))) // 86400000000 AS INTEGER) AS days_missing
FROM keyed WHERE show_id IS NOT NULL GROUP BY show_id
HAVING epoch_us((SELECT max(updated_at) FROM keyed)) - epoch_us(max(updated_at)) > 30 * 86400000000
