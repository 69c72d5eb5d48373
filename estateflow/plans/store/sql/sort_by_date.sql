SELECT * FROM listings ORDER BY date NULLS FIRST
