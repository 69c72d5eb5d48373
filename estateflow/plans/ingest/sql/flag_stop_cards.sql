-- uses: delivered_cards
SELECT feed, run_date, page_num, card_pos, lane, is_stop FROM delivered_cards
