-- uses: listing_numbers
SELECT id, feed, unit_price, shown_unit_price, unit_price / shown_unit_price AS ratio
FROM listing_numbers
WHERE 20 * abs(unit_price - shown_unit_price) > shown_unit_price
