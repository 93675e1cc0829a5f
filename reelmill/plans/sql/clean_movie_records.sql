SELECT item_id, run_id, title, english_title, genres, release_date, year, rating, actors, directors, summary,
    countries, duration, source, url, crawl_time, accepted
FROM $cleaned_items
