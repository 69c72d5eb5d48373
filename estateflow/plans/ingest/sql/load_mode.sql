SELECT feed, count(id) AS stored_rows, max(date) AS max_date, max(date) IS NULL AS is_initial
FROM feeds LEFT JOIN listings USING (feed)
GROUP BY feed
