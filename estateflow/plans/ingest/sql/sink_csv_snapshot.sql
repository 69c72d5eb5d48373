-- uses: delivered_cards
SELECT replace(feed, '-', '_') AS feed, run_date,
       title, address, price, area, price_per_m2, bedrooms, toilets, date
FROM delivered_cards
