SELECT title, address, price, area, price_per_m2, bedrooms, toilets, date, id
FROM listings
WHERE feed = 'nha_dat_ban_tp_hcm' AND month(date) IN (1, 2)
ORDER BY date
