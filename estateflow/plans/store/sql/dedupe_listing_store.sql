-- uses: listing_numbers
SELECT first(id ORDER BY loaded_at, id) AS id, feed, date, min(loaded_at) AS loaded_at, count(*) AS copies
FROM listing_numbers
GROUP BY feed, title, address, price, area, price_per_m2, bedrooms, toilets, date
