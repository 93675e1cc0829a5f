-- Each scraped item once, stripped of white space and with its empty list items dropped.
WITH blank AS (
    SELECT string_agg(chr(code::INT), '') AS characters
    FROM range(1, 12289) AS codes(code)
    WHERE regexp_full_match(chr(code::INT), '[\pZ\t-\r\x1C-\x1F\x85]')
), stripped AS (
    SELECT DISTINCT item_id, run_id,
        coalesce(trim(COLUMNS([
            'title', 'english_title', 'release_date', 'year', 'rating', 'summary', 'duration', 'source', 'url',
            'crawl_time'
        ]), characters), '') AS '\0',
        [trim(item, characters) FOR item IN coalesce(genres, []) IF trim(item, characters) != ''] AS genres,
        [trim(item, characters) FOR item IN coalesce(actors, []) IF trim(item, characters) != ''] AS actors,
        [trim(item, characters) FOR item IN coalesce(directors, []) IF trim(item, characters) != ''] AS directors,
        [trim(item, characters) FOR item IN coalesce(countries, []) IF trim(item, characters) != ''] AS countries
    FROM (SELECT *, (SELECT characters FROM blank) AS characters FROM raw_movies)
)
SELECT * REPLACE (if(title = '', '未知电影', title) AS title), title NOT IN ('', '未知电影') AS accepted FROM stripped
