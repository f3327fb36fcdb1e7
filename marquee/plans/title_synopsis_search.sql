-- The 20 best shows for the first five synopsis terms of the most popular show.
WITH {{catalog_ctes}},
texts AS (
  SELECT show_id, name, overview, popularity,
         regexp_extract_all(nfc_normalize(lower(name || ' ' || coalesce(overview, ''))), '[\p{L}\p{M}\p{Nd}]+') AS cut
  FROM current_rec WHERE show_id IN (SELECT show_id FROM catalog)
),
query AS (
  SELECT DISTINCT unnest(regexp_extract_all(nfc_normalize(lower(overview)), '[\p{L}\p{M}\p{Nd}]+')[1:5]) AS term
  FROM (SELECT overview FROM texts WHERE overview IS NOT NULL ORDER BY popularity DESC, show_id LIMIT 1)
),
sizes AS (SELECT count(*) AS n, avg(len(cut)) AS mean FROM texts),
hits AS (
  SELECT show_id, name, len(cut) AS length, term, count(*) AS times
  FROM (SELECT show_id, name, cut, unnest(cut) AS term FROM texts) SEMI JOIN query USING (term)
  GROUP BY ALL
),
scored AS (
  SELECT show_id, name, count(*) AS matched,
         sum(ln(1 + (n - d + 0.5) / (d + 0.5)) * 2.2 * times / (times + 0.3 + 0.9 * length / mean)) AS score
  FROM (SELECT *, count(*) OVER (PARTITION BY term) AS d FROM hits), sizes GROUP BY show_id, name
)
SELECT CAST(row_number() OVER (ORDER BY round(score, 9) DESC, show_id) AS INTEGER) AS rank, show_id, name,
       CAST(matched AS INTEGER) AS matched, score
FROM scored ORDER BY rank LIMIT 20
