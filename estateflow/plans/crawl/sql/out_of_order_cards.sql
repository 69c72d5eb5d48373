-- uses: delivered_cards
WITH neighbours AS (
    SELECT *, lag(date) OVER run AS previous_date, lead(date) OVER run AS next_date
    FROM delivered_cards WHERE date IS NOT NULL
    WINDOW run AS (PARTITION BY feed, run_date ORDER BY page_num, card_pos)
)
SELECT feed, run_date, page_num, card_pos, if(date < next_date, 'older', 'newer') AS finding,
       date, previous_date, next_date, is_stop
FROM neighbours
WHERE sign(date - previous_date) * sign(date - next_date) = 1
