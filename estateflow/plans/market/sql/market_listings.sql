-- uses: listing_numbers
SELECT *, year(date)::INTEGER AS year, date_trunc('month', date)::DATE AS month
FROM listing_numbers JOIN feeds USING (feed)
