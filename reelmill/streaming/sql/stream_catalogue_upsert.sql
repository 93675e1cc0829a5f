SELECT url, record_id, title, genres, rating, source, crawl_time, sightings
FROM $current_movies JOIN (SELECT url, count(*) AS sightings FROM movies GROUP BY url) USING (url)
