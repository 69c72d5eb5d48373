-- uses: delivered_cards
WITH runs AS (
    SELECT *, lag(run_date) OVER (PARTITION BY feed ORDER BY run_date) AS previous_run
    FROM (SELECT DISTINCT feed, run_date FROM raw_cards)
    QUALIFY previous_run IS NOT NULL
), ads AS (
    SELECT feed, run_date, title, location, area, first(price ORDER BY page_num, card_pos) AS price
    FROM delivered_cards WHERE title <> '' GROUP BY ALL
), earlier AS (
    SELECT runs.*, title, location, area, price AS old_price
    FROM runs JOIN ads ON ads.feed = runs.feed AND ads.run_date = runs.previous_run
), later AS (
    SELECT runs.*, title, location, area, price AS new_price FROM runs JOIN ads USING (feed, run_date)
)
SELECT feed, run_date, title, location, area, previous_run,
       CASE WHEN old_price IS NULL THEN 'appeared' WHEN new_price IS NULL THEN 'vanished'
            ELSE 'repriced' END AS change,
       old_price, new_price
FROM earlier FULL JOIN later USING (feed, run_date, previous_run, title, location, area)
WHERE old_price IS DISTINCT FROM new_price
