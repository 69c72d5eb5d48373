SELECT t.capture_id, t.feed, t.run_date, t.page_num,
       first(r.capture_id ORDER BY r.fetched_at, r.capture_id) AS recovery_id, min(r.fetched_at) AS recovered_at
FROM page_snapshots t LEFT JOIN (FROM page_snapshots WHERE html IS NOT NULL) r
ON r.feed = t.feed AND r.run_date = t.run_date AND r.page_num = t.page_num
   AND r.fetched_at > t.fetched_at AND r.fetched_at <= t.fetched_at + INTERVAL 600 SECOND
WHERE t.html IS NULL
GROUP BY ALL
