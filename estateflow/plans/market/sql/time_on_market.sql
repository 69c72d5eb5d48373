-- uses: listing_numbers, max_date
WITH days AS (
    SELECT *, coalesce(date - lag(date) OVER (PARTITION BY feed, title, address, area ORDER BY date), 31) AS pause
    FROM (SELECT DISTINCT feed, title, address, area, date FROM listing_numbers)
    WHERE title <> '' AND date IS NOT NULL
), spells AS (
    SELECT *, max(date) FILTER (pause > 30) OVER (PARTITION BY feed, title, address, area ORDER BY date) AS first_date
    FROM days
)
SELECT feed, title, address, area, first_date, max(date) AS last_date,
       (last_date - first_date + 1)::INTEGER AS days_listed, count(*)::INTEGER AS posting_days,
       max(m.max_date) - last_date <= 30 AS is_open
FROM spells JOIN max_date m USING (feed)
GROUP BY feed, title, address, area, first_date
