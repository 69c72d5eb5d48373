-- uses: market_listings
WITH sized AS (FROM market_listings WHERE date IS NOT NULL AND address <> '' AND area_m2 IS NOT NULL),
nearest AS (
    SELECT s.id, c.id AS other, c.unit_price AS other_price, row_number() OVER (
        PARTITION BY s.id ORDER BY abs(c.exact_area - s.exact_area), c.date DESC, c.id
    ) AS place
    FROM sized s JOIN sized c USING (deal, city, address)
    WHERE c.title <> s.title AND c.unit_price IS NOT NULL AND s.date - c.date BETWEEN 1 AND 90
    QUALIFY place <= 5
)
SELECT id, count(other)::INTEGER AS comparable_count, arg_min(other, place) AS nearest_id,
       area_m2 * median(other_price) AS estimate_vnd
FROM sized LEFT JOIN nearest USING (id)
GROUP BY id, area_m2
