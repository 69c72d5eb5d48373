-- uses: priced_listings
WITH worded AS (
    SELECT *, regexp_extract_all(lower(nfc_normalize(title)), '[\pL\p{Nd}]+') AS words FROM priced_listings
), phrases AS (
    SELECT DISTINCT id, deal, unit_price / group_median AS ratio,
           unnest(list_transform(range(1, len(words)), lambda n: words[n] || ' ' || words[n + 1])) AS phrase
    FROM worded
)
SELECT deal, phrase, count(*) AS listing_count, geomean(ratio) AS premium
FROM phrases GROUP BY deal, phrase HAVING listing_count >= 20
