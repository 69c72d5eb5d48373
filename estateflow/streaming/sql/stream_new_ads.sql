-- uses: delivered_cards, listing_numbers
SELECT feed, title, address, area, min(fetched_at) AS first_seen,
       first(price ORDER BY fetched_at, run_date, page_num, card_pos) AS price
FROM delivered_cards ANTI JOIN listing_numbers USING (feed, title, address, area)
WHERE title <> ''
GROUP BY ALL
