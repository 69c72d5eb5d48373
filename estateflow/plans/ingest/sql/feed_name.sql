SELECT feed, split_part(url_template, '/', 4) AS slug, replace(slug, '-', '_') AS table_name FROM feeds
