-- uses: market_listings
WITH years AS (
    SELECT deal, city, address, year, count(*) AS listing_count, median(unit_price) AS median_unit_price
    FROM market_listings WHERE month(date) IN (1, 2) GROUP BY ALL
)
SELECT y.*, y.listing_count / p.listing_count AS count_ratio,
       y.median_unit_price / p.median_unit_price AS price_ratio
FROM years y LEFT JOIN years p ON (p.deal, p.city, p.address, p.year + 1) = (y.deal, y.city, y.address, y.year)
