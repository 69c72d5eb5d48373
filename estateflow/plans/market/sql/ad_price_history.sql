-- uses: listing_numbers
WITH days AS (
    SELECT feed, title, address, area, date, first(price_vnd ORDER BY loaded_at DESC, id) AS price_vnd
    FROM listing_numbers WHERE title <> '' AND date IS NOT NULL AND price_vnd IS NOT NULL GROUP BY ALL
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY feed, title, address, area ORDER BY date)
              - row_number() OVER (PARTITION BY feed, title, address, area, price_vnd ORDER BY date) AS island
    FROM days
), periods AS (
    SELECT feed, title, address, area, price_vnd, island, min(date) AS valid_from FROM islands GROUP BY ALL
)
SELECT feed, title, address, area, (row_number() OVER ad)::INTEGER AS version, valid_from,
       lead(valid_from) OVER ad AS valid_to, price_vnd, price_vnd - lag(price_vnd) OVER ad AS change_vnd
FROM periods
WINDOW ad AS (PARTITION BY feed, title, address, area ORDER BY valid_from)
