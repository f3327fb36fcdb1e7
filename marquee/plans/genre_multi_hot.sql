-- One row per cleaned show with its 0/1 genre flags.
WITH {{catalog_ctes}}
SELECT show_id,
       max(genre_drama) AS genre_drama, max(genre_comedy) AS genre_comedy, max(genre_crime) AS genre_crime,
       max(genre_documentary) AS genre_documentary, max(genre_animation) AS genre_animation,
       max(genre_reality) AS genre_reality, max(genre_thriller) AS genre_thriller, max(genre_music) AS genre_music,
       max(genre_musical) AS genre_musical, max(genre_kids) AS genre_kids, max(genre_family) AS genre_family,
       max(genre_mystery) AS genre_mystery, max(genre_romance) AS genre_romance, max(genre_horror) AS genre_horror,
       max(genre_sport) AS genre_sport, max(genre_history) AS genre_history,
       max(genre_science_fiction) AS genre_science_fiction, max(genre_talk_variety) AS genre_talk_variety,
       max(genre_news_current_affairs) AS genre_news_current_affairs, max(genre_travel_food) AS genre_travel_food
FROM fgroups GROUP BY show_id
