-- Each show's popularity as known at midnight of its air dates, beside its popularity now.
WITH {{catalog_ctes}},
one_per_time AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY show_id, updated_at
      ORDER BY popularity DESC, name, overview NULLS LAST, number_of_seasons NULLS LAST,
               number_of_episodes NULLS LAST, eposide_run_time NULLS LAST, adult NULLS LAST, status_id NULLS LAST,
               type_id NULLS LAST) AS rn
    FROM complete)
  WHERE rn = 1
),
described AS (
  SELECT *, {'a': name, 'b': overview, 'c': popularity, 'd': number_of_seasons, 'e': number_of_episodes,
             'f': eposide_run_time, 'g': adult, 'h': status_id, 'i': type_id} AS content
  FROM one_per_time
),
changes AS (
  SELECT *, lag(content) OVER shown AS previous, row_number() OVER shown AS place FROM described
  WINDOW shown AS (PARTITION BY show_id ORDER BY updated_at NULLS FIRST)
),
versions AS (SELECT * FROM changes WHERE place = 1 OR content IS DISTINCT FROM previous),
history AS (
  SELECT show_id, popularity, CAST(row_number() OVER held AS INTEGER) AS version, updated_at AS valid_from,
         lead(updated_at) OVER held AS valid_to
  FROM versions WINDOW held AS (PARTITION BY show_id ORDER BY updated_at NULLS FIRST)
)
SELECT d.show_id, d.is_first, d.date, h.version, h.popularity, n.popularity AS popularity_now
FROM (SELECT DISTINCT show_id, is_first, date FROM air_dates WHERE date IS NOT NULL) d
JOIN history h ON h.show_id = d.show_id AND h.valid_from <= d.date AND (h.valid_to > d.date OR h.valid_to IS NULL)
JOIN history n ON n.show_id = d.show_id AND n.valid_to IS NULL
