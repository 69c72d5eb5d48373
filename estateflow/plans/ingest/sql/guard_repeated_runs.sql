-- uses: snapshot_name, kept_cards
WITH runs AS (
    SELECT *, EXISTS (FROM snapshot_files WHERE starts_with(path, r.snapshot_name || '/')) AS is_refused,
           (SELECT count(*) FROM kept_cards k WHERE k.feed = r.feed AND k.run_date = r.run_date) AS kept
    FROM snapshot_name r
)
SELECT feed, run_date, snapshot_name, if(is_refused, 'refused', 'loaded') AS status,
       if(is_refused, 0, kept) AS appended_rows
FROM runs
