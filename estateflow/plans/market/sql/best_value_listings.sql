-- uses: priced_listings
WITH latest AS (
    FROM priced_listings WHERE NOT is_outlier AND bedroom_count IS NOT NULL AND title <> ''
    QUALIFY 1 = row_number() OVER (PARTITION BY feed, title, address, area ORDER BY date DESC, loaded_at DESC, id)
)
SELECT deal, city, address, bedroom_count,
       (row_number() OVER (
           PARTITION BY deal, city, address, bedroom_count ORDER BY unit_price, date DESC, id
       ))::INTEGER AS place,
       id, date, unit_price
FROM latest
QUALIFY place <= 5
