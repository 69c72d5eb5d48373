-- uses: scan_jdbc
WITH posts AS (
    SELECT * REPLACE (lower(regexp_replace(author, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g')) AS author)
    FROM scan_jdbc
), authors AS (
    SELECT feed, author, count(DISTINCT (title, address, area)) AS ad_count, count(*) AS post_count
    FROM posts WHERE title <> '' AND author <> '' GROUP BY ALL
)
SELECT feed, (row_number() OVER (PARTITION BY feed ORDER BY ad_count DESC, author))::INTEGER AS place,
       author, ad_count, post_count, ad_count / sum(ad_count) OVER (PARTITION BY feed) AS ad_share
FROM authors
QUALIFY place <= 10
