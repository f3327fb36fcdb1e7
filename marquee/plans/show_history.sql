-- Every version of every show with the period in which it held.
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
versions AS (SELECT * FROM changes WHERE place = 1 OR content IS DISTINCT FROM previous)
SELECT show_id, CAST(row_number() OVER held AS INTEGER) AS version, updated_at AS valid_from,
       lead(updated_at) OVER held AS valid_to, lead(updated_at) OVER held IS NULL AS is_current,
       name, overview, popularity, number_of_seasons, number_of_episodes, eposide_run_time, adult, status_id, type_id
FROM versions WINDOW held AS (PARTITION BY show_id ORDER BY updated_at NULLS FIRST)
