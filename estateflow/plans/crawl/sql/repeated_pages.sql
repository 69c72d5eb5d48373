-- uses: delivered_cards
WITH contents AS (
    SELECT feed, run_date, page_num, list([title, location, price, area] ORDER BY card_pos) AS content
    FROM delivered_cards GROUP BY ALL
)
SELECT feed, run_date, page_num, min(page_num) OVER (PARTITION BY feed, run_date, content) AS same_as_page,
       len(content)::INTEGER AS card_count
FROM contents
QUALIFY same_as_page < page_num
