-- uses: priced_listings
SELECT id, if(unit_price > group_median, 'high', 'low') AS side, unit_price, group_median, group_size
FROM priced_listings WHERE is_outlier
