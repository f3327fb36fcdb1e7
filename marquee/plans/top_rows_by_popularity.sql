-- The ten most popular clean rows.
WITH {{catalog_ctes}}
SELECT CAST(row_number() OVER (ORDER BY popularity DESC NULLS LAST, show_id, genre_name ASC NULLS FIRST,
                               network_name ASC NULLS FIRST, vote_count ASC NULLS FIRST,
                               vote_average ASC NULLS FIRST) AS INTEGER) AS rank, *
FROM clean ORDER BY rank LIMIT 10
