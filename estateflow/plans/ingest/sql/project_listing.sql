-- uses: delivered_cards
SELECT feed, run_date, page_num, card_pos, title, address, price, area, price_per_m2, bedrooms, toilets, date
FROM delivered_cards
