-- uses: listing_numbers, dedupe_listing_store, resolve_districts, correct_unit_slips
WITH screened AS (
    SELECT l.id, l.date, f.deal, d.district_id, d.city, l.area_m2,
           coalesce(s.corrected_unit_price, l.unit_price) AS unit_price,
           CASE WHEN l.id NOT IN (SELECT id FROM dedupe_listing_store) THEN 'copy'
                WHEN f.feed IS NULL THEN 'unknown_feed'
                WHEN l.date IS NULL THEN 'undated'
                WHEN d.district_id IS NULL THEN 'no_district'
                WHEN l.unit_price IS NULL THEN 'unpriced'
                WHEN s.evidence = 'none' THEN 'outlier'
                WHEN s.power <> 0 THEN 'corrected' ELSE 'clean' END AS status
    FROM listing_numbers l
    LEFT JOIN feeds f ON f.feed = l.feed
    LEFT JOIN resolve_districts d ON d.feed = l.feed AND d.address = l.address
    LEFT JOIN correct_unit_slips s ON s.id = l.id
)
SELECT id, status, date, deal, district_id, city, area_m2, unit_price
FROM screened WHERE status IN ('clean', 'corrected')
UNION ALL BY NAME
SELECT id, status FROM screened WHERE status NOT IN ('clean', 'corrected')
