SELECT deal, address, area, title, min(id) AS id,
       list_distinct(regexp_extract_all(lower(nfc_normalize(title)), '[\pL\p{Nd}]+')) AS words
FROM listings JOIN feeds USING (feed)
WHERE title <> '' AND address <> '' AND area <> ''
GROUP BY deal, address, area, title
