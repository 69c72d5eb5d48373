-- uses: market_listings
SELECT *, median(unit_price) OVER place AS group_median, count(*) OVER place AS group_size,
       group_size >= 5 AND (unit_price > 5 * group_median OR 5 * unit_price < group_median) AS is_outlier
FROM market_listings
WHERE date IS NOT NULL AND address <> '' AND unit_price IS NOT NULL
WINDOW place AS (PARTITION BY deal, city, address, year)
