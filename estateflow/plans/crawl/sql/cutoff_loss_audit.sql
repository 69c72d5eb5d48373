-- uses: delivered_cards
WITH trials AS (
    SELECT *, ((page_num - 1) % lanes + lanes) % lanes AS trial_lane,
           NOT bool_or(is_stop) OVER (
               PARTITION BY feed, run_date, lanes, trial_lane ORDER BY page_num, card_pos
           ) AS is_kept
    FROM (SELECT *, unnest([1, 2, 4]) AS lanes FROM delivered_cards)
)
SELECT feed, run_date, lanes, (count(DISTINCT trial_lane) FILTER (is_stop))::INTEGER AS stopped_lanes,
       count(date) FILTER (is_kept) AS kept,
       count(*) FILTER (is_kept AND date <> run_date) AS stale_kept,
       count(*) FILTER (NOT is_kept AND date = run_date) AS fresh_lost
FROM trials GROUP BY ALL
