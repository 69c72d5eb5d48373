-- uses: delivered_cards
SELECT feed, run_date, page_num, card_pos, day, date FROM delivered_cards
