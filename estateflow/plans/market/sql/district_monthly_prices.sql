-- uses: priced_listings
WITH months AS (
    SELECT deal, city, address, month, count(*) AS listing_count, quantile_cont(unit_price, 0.25) AS p25,
           median(unit_price) AS median, quantile_cont(unit_price, 0.75) AS p75
    FROM priced_listings GROUP BY ALL
)
SELECT m.*, m.median / p.median AS month_ratio
FROM months m LEFT JOIN months p
ON (p.deal, p.city, p.address) = (m.deal, m.city, m.address) AND p.month + INTERVAL 1 MONTH = m.month
