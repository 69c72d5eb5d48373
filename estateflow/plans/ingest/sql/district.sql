-- uses: delivered_cards
SELECT feed, run_date, page_num, card_pos, location, address FROM delivered_cards
