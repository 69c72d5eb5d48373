-- uses: listing_numbers, kept_cards
SELECT feed, title, address, area, min(date) AS first_date, max(date) AS last_date, count(*) AS sightings,
       first(price ORDER BY date DESC, run_date DESC NULLS LAST, page_num, card_pos, loaded_at DESC, id) AS price
FROM (FROM listing_numbers UNION ALL BY NAME FROM kept_cards)
WHERE title <> '' AND date IS NOT NULL
GROUP BY feed, title, address, area
