-- The catalogue with the typed readings and item sets that many statements need.
SELECT *,
    CASE WHEN regexp_full_match(rating, '[0-9]+(\.[0-9]+)?') THEN rating::DOUBLE END AS rating_value,
    coalesce(nullif(regexp_extract(year, '[0-9]{4}'), ''), nullif(regexp_extract(release_date, '[0-9]{4}'), ''))::INT
        AS release_year,
    coalesce(regexp_extract_all(title, '《([^》]*)》', 1)[1], title) AS name,
    nullif(regexp_extract(crawl_time, '^[0-9]{4}-(0[1-9]|1[0-2])'), '') AS month,
    coalesce(source, 'unknown') AS site,
    list_distinct(list_filter(coalesce(genres, []), lambda item: item != '')) AS genre_set,
    list_distinct(list_filter(coalesce(actors, []), lambda item: item != '')) AS actor_set,
    list_distinct(list_filter(coalesce(directors, []), lambda item: item != '')) AS director_set,
    list_distinct(list_filter(coalesce(countries, []), lambda item: item != '')) AS country_set
FROM movies
