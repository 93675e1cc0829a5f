SELECT name, release_year, count(*) AS urls,
    list_sort(list_distinct(flatten(list(genre_set)))) AS genres,
    list_sort(list_distinct(flatten(list(director_set)))) AS directors,
    list_sort(list_distinct(flatten(list(country_set)))) AS countries,
    first(summary ORDER BY length(summary) DESC, record_id) FILTER (summary != '') AS summary,
    avg(rating_value) AS avg_rating
FROM $current_movies
WHERE name != '' AND release_year IS NOT NULL
GROUP BY name, release_year
