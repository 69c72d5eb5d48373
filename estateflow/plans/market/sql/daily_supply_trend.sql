-- uses: market_listings
WITH posts AS (
    SELECT *, title <> '' AND 1 = row_number() OVER (PARTITION BY feed, title, address, area ORDER BY date) AS is_new
    FROM market_listings WHERE date IS NOT NULL
), calendar AS (
    SELECT deal, city, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM posts GROUP BY deal, city
), days AS (
    SELECT deal, city, date, count(id) AS listing_count, count(*) FILTER (is_new) AS new_ads
    FROM calendar LEFT JOIN posts USING (deal, city, date) GROUP BY ALL
)
SELECT *, (sum(listing_count) OVER (PARTITION BY deal, city ORDER BY date ROWS 6 PRECEDING))::BIGINT AS sum_7d,
       (sum(listing_count) OVER (PARTITION BY deal, city ORDER BY date ROWS 27 PRECEDING))::BIGINT AS sum_28d
FROM days
