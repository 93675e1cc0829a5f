SELECT feed, page::INT AS page_no, source,
    replace(replace(url_template, '{page}', page::VARCHAR), '{offset}', ((page - 1) * stride)::VARCHAR) AS url
FROM (SELECT *, unnest(generate_series(first_page, last_page)) AS page FROM feeds)
