-- uses: priced_listings
SELECT city, address, coalesce(kind, 'all') AS kind, year,
       count(*) FILTER (deal = 'sale') AS sale_count, count(*) FILTER (deal = 'rent') AS rent_count,
       median(unit_price) FILTER (deal = 'sale') AS sale_median,
       median(unit_price) FILTER (deal = 'rent') AS rent_median,
       12 * rent_median / sale_median AS gross_yield
FROM priced_listings
GROUP BY 1, 2, 3, 4
HAVING sale_count > 0 AND rent_count > 0
