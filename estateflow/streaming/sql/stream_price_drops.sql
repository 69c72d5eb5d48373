-- uses: card_numbers, listing_numbers
WITH last_stored AS (
    SELECT feed, title, address, area, first(price_vnd ORDER BY date DESC, loaded_at DESC, id) AS stored_vnd
    FROM listing_numbers WHERE date IS NOT NULL AND price_vnd IS NOT NULL GROUP BY ALL
)
SELECT feed, run_date, page_num, card_pos, title,
       coalesce(lag(price_vnd) OVER (
           PARTITION BY feed, title, address, area ORDER BY fetched_at, run_date, page_num, card_pos
       ), stored_vnd) AS previous_vnd,
       price_vnd
FROM card_numbers LEFT JOIN last_stored USING (feed, title, address, area)
WHERE title <> '' AND price_vnd IS NOT NULL
QUALIFY price_vnd < previous_vnd
