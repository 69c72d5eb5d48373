-- uses: kept_cards
SELECT feed, run_date, page_num, card_pos, lane, title, address, city, date FROM kept_cards
