-- uses: delivered_cards
SELECT feed, run_date, page_num, card_pos, title, address, price, area, price_per_m2, bedrooms, toilets, date
FROM delivered_cards c
WHERE date <= run_date AND NOT EXISTS (FROM listings l WHERE l.feed = c.feed AND l.date >= c.date)
QUALIFY 1 = row_number() OVER (
    PARTITION BY feed, date, title, address, price, area, price_per_m2, bedrooms, toilets
    ORDER BY run_date, page_num, card_pos
)
