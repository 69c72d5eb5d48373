-- uses: delivered_cards
SELECT * FROM delivered_cards
WHERE date IS NOT NULL
QUALIFY NOT bool_or(is_stop) OVER (PARTITION BY feed, run_date, lane ORDER BY page_num, card_pos)
