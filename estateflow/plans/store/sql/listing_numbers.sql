-- uses: displayed_numbers
SELECT * EXCLUDE (run_date, page_num, card_pos, fetched_at) FROM displayed_numbers WHERE id IS NOT NULL
