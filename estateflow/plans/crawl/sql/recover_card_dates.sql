-- uses: delivered_cards
WITH undated AS (
    SELECT c.feed, c.run_date, c.page_num, c.card_pos, c.day, c.fetched_at,
           regexp_replace(c.day, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS written,
           arg_max(n.date, n.card_pos) FILTER (n.card_pos < c.card_pos) AS date_before,
           arg_min(n.date, n.card_pos) FILTER (n.card_pos > c.card_pos) AS date_after
    FROM delivered_cards c JOIN delivered_cards n USING (feed, run_date, page_num)
    WHERE c.date IS NULL
    GROUP BY ALL
), clues AS (
    SELECT *,
           try_cast(CASE
               WHEN regexp_matches(written, '^0000-|/0000$') THEN NULL
               WHEN regexp_full_match(written, '\d{4}-\d\d-\d\d') THEN written
               WHEN regexp_full_match(written, '\d\d?/\d\d?/\d{4}')
                   THEN regexp_replace(written, '(.*)/(.*)/(.*)', '\3-\2-\1')
               WHEN regexp_full_match(written, '\d\d?/\d\d?/\d\d')
                   THEN regexp_replace(written, '(.*)/(.*)/(.*)', '20\3-\2-\1')
           END AS DATE) AS other_format,
           CASE written WHEN 'Hôm nay' THEN fetched_at::DATE WHEN 'Hôm qua' THEN fetched_at::DATE - 1
           END AS relative_day,
           CASE WHEN date_before = date_after THEN date_before END AS neighbours
    FROM undated
)
SELECT feed, run_date, page_num, card_pos, day, coalesce(other_format, relative_day, neighbours) AS date,
       CASE WHEN other_format IS NOT NULL THEN 'other_format' WHEN relative_day IS NOT NULL THEN 'relative_day'
            WHEN neighbours IS NOT NULL THEN 'neighbours' END AS evidence
FROM clues
