-- uses: delivered_cards
SELECT feed, run_date, page_num, card_pos,
       row_number() OVER (
           PARTITION BY feed ORDER BY date DESC NULLS LAST, run_date DESC, page_num, card_pos
       ) AS position,
       date, title
FROM delivered_cards
