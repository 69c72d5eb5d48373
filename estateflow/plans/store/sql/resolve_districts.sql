-- DuckDB counts edits in bytes, so the test for one edit is spelled out on code points.
WITH spellings AS (SELECT feed, coalesce(address, '') AS address, count(*) AS listing_count FROM listings GROUP BY ALL),
folded AS (
    SELECT name, regexp_replace(
        trim(regexp_replace(replace(lower(strip_accents(name)), 'đ', 'd'), '[\t-\r\x{85}\pZ]+', ' ', 'g')),
        '^(quan|q\.|huyen) ', ''
    ) AS text
    FROM (SELECT address AS name FROM spellings UNION SELECT district FROM districts)
), near AS (
    SELECT a.name AS address, d.*, (a.text <> b.text)::INTEGER AS edits
    FROM folded a, districts d JOIN folded b ON b.name = d.district
    WHERE a.text <> '' AND list_bool_or(list_transform(range(length(a.text) + 1), lambda n:
        left(a.text, n) = left(b.text, n) AND (
            substr(a.text, n + 2) IN (substr(b.text, n + 1), substr(b.text, n + 2))
            OR substr(a.text, n + 1) = substr(b.text, n + 2)
        )
    ))
)
SELECT feed, address, listing_count, district_id, district, near.city, edits
FROM spellings LEFT JOIN near USING (address) LEFT JOIN feeds USING (feed)
QUALIFY 1 = row_number() OVER (
    PARTITION BY feed, address ORDER BY edits, near.city IS DISTINCT FROM feeds.city, district_id
)
