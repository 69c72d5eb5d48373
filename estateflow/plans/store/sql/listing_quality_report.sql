-- uses: listing_numbers
WITH cells AS (
    SELECT feed, unnest([
        {'field': 'title', 'text': title, 'is_read': true},
        {'field': 'address', 'text': address, 'is_read': true},
        {'field': 'price', 'text': price, 'is_read': price_basis <> 'unreadable'},
        {'field': 'area', 'text': area, 'is_read': area_m2 IS NOT NULL},
        {'field': 'price_per_m2', 'text': price_per_m2, 'is_read': shown_unit_price IS NOT NULL},
        {'field': 'bedrooms', 'text': bedrooms, 'is_read': bedroom_count IS NOT NULL},
        {'field': 'toilets', 'text': toilets, 'is_read': toilet_count IS NOT NULL}
    ], recursive := true)
    FROM listing_numbers
)
SELECT feed, field, count(*) AS row_count, count(*) FILTER (text = '') AS missing,
       count(*) FILTER (text <> '' AND NOT is_read) AS unreadable,
       count(DISTINCT text) FILTER (text <> '') AS distinct_values, max(length(text))::INTEGER AS max_length
FROM cells GROUP BY feed, field
