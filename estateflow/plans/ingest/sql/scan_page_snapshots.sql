SELECT DISTINCT ON (feed, run_date, page_num)
       feed, run_date, page_num, capture_id, fetched_at, strlen(html) AS byte_count, md5(html) AS html_md5
FROM page_snapshots
WHERE html IS NOT NULL
ORDER BY fetched_at DESC, capture_id DESC
