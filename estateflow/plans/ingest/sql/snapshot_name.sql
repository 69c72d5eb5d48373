-- uses: feed_name
SELECT DISTINCT feed, run_date, table_name, slug || ' ' || run_date AS snapshot_name
FROM raw_cards JOIN feed_name USING (feed)
