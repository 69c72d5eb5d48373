WITH present AS (SELECT DISTINCT feed, run_date, page_num FROM raw_cards WHERE page_num >= 1),
absent AS (
    SELECT feed, run_date, unnest(range(1, max(page_num)))::INTEGER AS page_num FROM present GROUP BY feed, run_date
    EXCEPT FROM present
), stretches AS (
    SELECT *, page_num - row_number() OVER (PARTITION BY feed, run_date ORDER BY page_num) AS stretch FROM absent
)
SELECT feed, run_date, min(page_num) AS first_page, max(page_num) AS last_page, count(*)::INTEGER AS page_count
FROM stretches GROUP BY feed, run_date, stretch
