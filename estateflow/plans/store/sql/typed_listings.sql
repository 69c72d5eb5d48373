-- uses: listing_numbers
SELECT id, price_basis, price_vnd, area_m2, unit_price, shown_unit_price, bedroom_count, toilet_count
FROM listing_numbers
