-- uses: card_numbers, kept_cards, priced_listings
SELECT c.feed, run_date, page_num, card_pos, c.unit_price, count(m.id) AS market_count,
       median(m.unit_price) AS market_median, c.unit_price / market_median AS premium
FROM (FROM card_numbers SEMI JOIN kept_cards USING (feed, run_date, page_num, card_pos)) c
JOIN feeds f USING (feed)
LEFT JOIN priced_listings m
ON m.deal = f.deal AND m.city = f.city AND m.address = c.address AND m.date >= run_date - 90 AND m.date < run_date
WHERE c.address <> '' AND c.unit_price IS NOT NULL
GROUP BY c.feed, run_date, page_num, card_pos, c.unit_price
