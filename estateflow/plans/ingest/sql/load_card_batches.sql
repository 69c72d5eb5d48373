-- uses: delivered_cards, kept_cards
WITH modes AS (
    SELECT feed, run_date,
           NOT EXISTS (FROM listings l WHERE l.feed = r.feed AND l.date IS NOT NULL)
           AND NOT EXISTS (
               FROM delivered_cards c WHERE c.feed = r.feed AND c.run_date < r.run_date AND c.date IS NOT NULL
           ) AS is_initial
    FROM (SELECT DISTINCT feed, run_date FROM raw_cards) r
)
SELECT feed, run_date, page_num, card_pos, is_initial,
       title, address, price, area, price_per_m2, bedrooms, toilets, date
FROM (
    FROM delivered_cards JOIN modes USING (feed, run_date) WHERE is_initial
    UNION ALL
    FROM kept_cards JOIN modes USING (feed, run_date) WHERE NOT is_initial
)
