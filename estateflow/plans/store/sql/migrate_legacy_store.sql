-- uses: listing_numbers, scan_jdbc
WITH older AS (SELECT * EXCLUDE (author), min(nullif(author, '')) AS author FROM scan_jdbc GROUP BY ALL),
newer AS (
    SELECT id, feed, title, address, price, area, price_per_m2, bedrooms, toilets, date FROM listing_numbers
)
SELECT if(id IS NULL, 'legacy', 'store') AS origin, id AS stored_id,
       feed, title, address, price, area, price_per_m2, bedrooms, toilets, dates[1] AS date, author
FROM (SELECT * EXCLUDE (date), [date] AS dates FROM newer)
FULL JOIN (SELECT * EXCLUDE (date), [date] AS dates FROM older)
USING (feed, title, address, price, area, price_per_m2, bedrooms, toilets, dates)
