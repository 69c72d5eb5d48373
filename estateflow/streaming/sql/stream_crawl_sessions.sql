WITH captures AS (
    SELECT DISTINCT capture_id, feed, run_date, (page_num - 1) % 2 AS lane, page_num, fetched_at,
           html IS NULL AS is_timeout
    FROM page_snapshots WHERE page_num >= 1
), pauses AS (
    SELECT *, coalesce(
        fetched_at > lag(fetched_at) OVER (PARTITION BY feed, run_date, lane ORDER BY fetched_at) + INTERVAL 60 SECOND,
        true
    ) AS is_start
    FROM captures
), sessions AS (
    SELECT *,
           max(fetched_at) FILTER (is_start) OVER (PARTITION BY feed, run_date, lane ORDER BY fetched_at) AS started_at
    FROM pauses
)
SELECT feed, run_date, lane, started_at, max(fetched_at) AS ended_at, count(*) AS fetches,
       count(*) FILTER (is_timeout) AS timeouts, max(page_num) AS max_page
FROM sessions GROUP BY ALL
