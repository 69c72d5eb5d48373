-- uses: delivered_cards
SELECT city, date_trunc('hour', fetched_at) AS hour_start, count(*) AS cards,
       count(*) FILTER (date = run_date) AS fresh_cards, count(*) - count(date) AS undated_cards
FROM delivered_cards GROUP BY ALL
