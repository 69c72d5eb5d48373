SELECT * FROM listings WHERE month(date) IN (1, 2)
