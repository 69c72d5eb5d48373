-- uses: delivered_cards
SELECT feed, run_date, page_num, card_pos, (row_number() OVER copies)::INTEGER AS copy_no,
       first(page_num) OVER copies AS first_page, first(card_pos) OVER copies AS first_pos, title
FROM delivered_cards
WHERE title <> ''
WINDOW copies AS (
    PARTITION BY feed, run_date, title, location, price, area, price_per_m2, bedrooms, toilets, day
    ORDER BY page_num, card_pos
)
QUALIFY copy_no > 1
