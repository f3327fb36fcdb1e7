-- Shared DuckDB CTEs: the cleaned catalog as the queries define it, used as
-- the reference each Spark query is tested against.
parsed AS (
  SELECT *,
         CASE WHEN regexp_full_match(trim(show_id, ' '), '[0-9]+')
              THEN TRY_CAST(trim(show_id, ' ') AS BIGINT) END AS key
  FROM shows
),
complete AS (
  SELECT key AS show_id, name, overview, popularity, number_of_seasons, number_of_episodes,
         eposide_run_time, adult, status_id, type_id, updated_at
  FROM parsed
  WHERE key IS NOT NULL AND name IS NOT NULL AND popularity IS NOT NULL AND NOT isnan(popularity)
),
current_rec AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY show_id
      ORDER BY updated_at DESC NULLS LAST, popularity DESC NULLS LAST, name ASC NULLS LAST,
               overview ASC NULLS LAST, number_of_seasons ASC NULLS LAST, number_of_episodes ASC NULLS LAST,
               eposide_run_time ASC NULLS LAST, adult ASC NULLS LAST, status_id ASC NULLS LAST,
               type_id ASC NULLS LAST) AS rn
    FROM complete)
  WHERE rn = 1
),
fad AS (
  SELECT show_id, min(date) AS first_air_date FROM air_dates WHERE is_first = 1 GROUP BY show_id
),
cshows AS (
  SELECT * FROM (
    SELECT c.show_id, c.name, c.popularity, c.number_of_seasons, c.number_of_episodes,
           c.eposide_run_time AS episode_run_time, c.adult, st.status_name, ty.type_name, f.first_air_date,
           CAST(floor(year(f.first_air_date) / 10) * 10 AS INTEGER) AS decade
    FROM current_rec c
    LEFT JOIN status_types st ON c.status_id = st.status_id
    LEFT JOIN show_types ty ON c.type_id = ty.type_id
    LEFT JOIN fad f ON c.show_id = f.show_id)
  WHERE decade IS NULL OR decade BETWEEN 1900 AND 2020
),
glinks AS (
  SELECT g.show_id, g.genre_type_id, gt.genre_name
  FROM genres g LEFT JOIN genre_types gt ON g.genre_type_id = gt.genre_type_id
),
nlinks AS (
  SELECT n.show_id, n.network_type_id, nt.network_name
  FROM networks n LEFT JOIN network_types nt ON n.network_type_id = nt.network_type_id
),
clean AS (
  SELECT s.show_id, s.name, s.popularity, s.number_of_seasons, s.number_of_episodes, s.episode_run_time,
         v.vote_average, v.vote_count, g.genre_name, n.network_name, s.status_name, s.type_name,
         s.first_air_date, s.adult, s.decade
  FROM cshows s
  LEFT JOIN show_votes v ON s.show_id = v.show_id
  LEFT JOIN glinks g ON s.show_id = g.show_id
  LEFT JOIN nlinks n ON s.show_id = n.show_id
),
catalog AS (
  SELECT show_id, name, popularity, vote_average, vote_count, decade, number_of_seasons, number_of_episodes,
         episode_run_time, status_name,
         coalesce(string_agg(DISTINCT genre_name, ', ' ORDER BY genre_name), 'Non renseigné') AS genres,
         min(network_name) AS network,
         vote_average * (CAST(vote_count AS DOUBLE) / (CAST(vote_count AS DOUBLE) + 100)) AS vote_quality
  FROM clean
  WHERE adult = 0 AND vote_count > 0
  GROUP BY show_id, name, popularity, vote_average, vote_count, decade, number_of_seasons, number_of_episodes,
           episode_run_time, status_name
),
fgroups AS (
  SELECT show_id, name, popularity, vote_average, vote_count, number_of_seasons, number_of_episodes,
         episode_run_time, decade, adult,
         max(CASE WHEN genre_name = 'Drama' THEN 1 ELSE 0 END) AS genre_drama,
         max(CASE WHEN genre_name = 'Comedy' THEN 1 ELSE 0 END) AS genre_comedy,
         max(CASE WHEN genre_name = 'Crime' THEN 1 ELSE 0 END) AS genre_crime,
         max(CASE WHEN genre_name = 'Documentary' THEN 1 ELSE 0 END) AS genre_documentary,
         max(CASE WHEN genre_name = 'Animation' THEN 1 ELSE 0 END) AS genre_animation,
         max(CASE WHEN genre_name = 'Reality' THEN 1 ELSE 0 END) AS genre_reality,
         max(CASE WHEN genre_name = 'Thriller' THEN 1 ELSE 0 END) AS genre_thriller,
         max(CASE WHEN genre_name = 'Music' THEN 1 ELSE 0 END) AS genre_music,
         max(CASE WHEN genre_name = 'Musical' THEN 1 ELSE 0 END) AS genre_musical,
         max(CASE WHEN genre_name = 'Kids' THEN 1 ELSE 0 END) AS genre_kids,
         max(CASE WHEN genre_name = 'Family' THEN 1 ELSE 0 END) AS genre_family,
         max(CASE WHEN genre_name = 'Mystery' THEN 1 ELSE 0 END) AS genre_mystery,
         max(CASE WHEN genre_name = 'Romance' THEN 1 ELSE 0 END) AS genre_romance,
         max(CASE WHEN genre_name = 'Horror' THEN 1 ELSE 0 END) AS genre_horror,
         max(CASE WHEN genre_name = 'Sport' THEN 1 ELSE 0 END) AS genre_sport,
         max(CASE WHEN genre_name = 'History' THEN 1 ELSE 0 END) AS genre_history,
         max(CASE WHEN genre_name = 'Science Fiction' THEN 1 ELSE 0 END) AS genre_science_fiction,
         max(CASE WHEN genre_name = 'Talk & Variety' THEN 1 ELSE 0 END) AS genre_talk_variety,
         max(CASE WHEN genre_name = 'News & Current Affairs' THEN 1 ELSE 0 END) AS genre_news_current_affairs,
         max(CASE WHEN genre_name = 'Travel & Food' THEN 1 ELSE 0 END) AS genre_travel_food
  FROM clean
  GROUP BY show_id, name, popularity, vote_average, vote_count, number_of_seasons, number_of_episodes,
           episode_run_time, decade, adult
),
filled AS (
  SELECT * REPLACE (
    coalesce(CASE WHEN isnan(popularity) THEN NULL ELSE popularity END, 0) AS popularity,
    coalesce(CASE WHEN isnan(vote_average) THEN NULL ELSE vote_average END, 0) AS vote_average,
    coalesce(vote_count, 0) AS vote_count,
    coalesce(number_of_seasons, 0) AS number_of_seasons,
    coalesce(number_of_episodes, 0) AS number_of_episodes,
    coalesce(episode_run_time, 0) AS episode_run_time,
    coalesce(decade, 0) AS decade,
    coalesce(adult, 0) AS adult)
  FROM fgroups
),
features AS (
  SELECT *,
         CAST(CASE WHEN number_of_seasons = 1 THEN 1 WHEN number_of_seasons <= 3 THEN 2
                   WHEN number_of_seasons <= 7 THEN 3 ELSE 4 END AS INTEGER) AS serie_length,
         vote_average * (CAST(vote_count AS DOUBLE) / (CAST(vote_count AS DOUBLE) + 100)) AS vote_quality,
         CASE WHEN number_of_seasons > 0 THEN CAST(number_of_episodes AS DOUBLE) / number_of_seasons
              ELSE 0.0 END AS content_density,
         CAST(CASE WHEN popularity >= 200 THEN 3 WHEN popularity >= 50 THEN 2 ELSE 1 END AS INTEGER)
           AS popularity_cat
  FROM filled
  WHERE episode_run_time >= 0 AND episode_run_time < 180 AND vote_count > 0 AND adult = 0
)
