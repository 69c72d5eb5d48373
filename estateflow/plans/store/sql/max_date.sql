SELECT feed, max(date) AS max_date FROM listings GROUP BY feed
