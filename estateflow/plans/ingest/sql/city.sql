-- uses: delivered_cards
SELECT feed, run_date, page_num, card_pos, location, city FROM delivered_cards
