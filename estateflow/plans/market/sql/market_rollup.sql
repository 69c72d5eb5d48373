-- uses: market_listings
WITH levels AS (SELECT *, unnest(['deal', 'city', 'district']) AS level FROM market_listings)
SELECT level, deal, if(level = 'deal', '', l.city) AS city, if(level = 'district', l.address, '') AS address,
       count(*) AS listing_count, count(DISTINCT (feed, title, l.address, area)) FILTER (title <> '') AS ad_count,
       avg((price_basis = 'negotiable')::INTEGER) AS negotiable_share,
       sum(price_vnd) FILTER (area_m2 > 0) / sum(area_m2) FILTER (price_vnd > 0) AS price_per_area
FROM levels l GROUP BY 1, 2, 3, 4
