WITH days AS (SELECT DISTINCT feed, loaded_at::DATE AS day FROM listings)
SELECT feed, day + 1 AS gap_start, lead(day) OVER (PARTITION BY feed ORDER BY day) - 1 AS gap_end,
       (gap_end - day)::INTEGER AS missed_days
FROM days
QUALIFY missed_days > 0
