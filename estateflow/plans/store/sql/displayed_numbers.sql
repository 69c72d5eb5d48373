-- Listings and delivered cards with their display text read as numbers, in exact integer fractions.
-- uses: delivered_cards
WITH displayed AS (
    SELECT id, feed, run_date, page_num, card_pos, fetched_at, loaded_at, date,
           coalesce(COLUMNS('^(title|address|price|area|price_per_m2|bedrooms|toilets)$'), '')
    FROM (FROM listings UNION ALL BY NAME FROM delivered_cards)
), squeezed AS (
    SELECT *, list_transform(
        [price, area, price_per_m2, bedrooms, toilets],
        lambda text: regexp_replace(text, '[\t-\r\x{85}\pZ]', '', 'g')
    ) AS texts
    FROM displayed
), matched AS (
    SELECT *, list_transform(
        list_transform(texts[1:3], lambda text: regexp_extract(
            text, '^(\d+|\d{1,3}(?:\.\d{3})+)(?:,(\d+))?(tỷ|triệu|tr|nghìn|m²)(/tháng|/m²)?$',
            ['whole', 'decimals', 'unit', 'per']
        )),
        lambda m: {
            'top': try(CAST(replace(m.whole, '.', '') || m.decimals AS HUGEINT) * CASE m.unit
                WHEN 'tỷ' THEN 1000000000 WHEN 'nghìn' THEN 1000 WHEN 'm²' THEN 1 ELSE 1000000 END),
            'bottom': try_cast('1' || repeat('0', length(m.decimals)) AS HUGEINT),
            'measure': CASE m.unit WHEN '' THEN NULL WHEN 'm²' THEN 'area' ELSE 'money' END || m.per
        }
    ) AS parts
    FROM squeezed
), fractions AS (
    SELECT *, CASE WHEN parts[1].measure LIKE 'money%' THEN parts[1] END AS p,
           CASE WHEN parts[2].measure = 'area' AND parts[2].top > 0
                     AND (parts[2].top - 1) // parts[2].bottom < 1000000000000000 THEN parts[2] END AS a,
           CASE WHEN parts[3].measure = 'money/m²' THEN parts[3] END AS s
    FROM matched
), money AS (
    SELECT *,
           CASE WHEN p.measure = 'money/m²'
                THEN try((2 * p.top * a.top + p.bottom * a.bottom) // (2 * p.bottom * a.bottom))
                ELSE (2 * p.top + p.bottom) // (2 * p.bottom) END AS any_total,
           CASE WHEN any_total BETWEEN 1 AND 1000000000000000 THEN any_total END AS total,
           (2 * total * a.bottom + a.top) // (2 * a.top) AS per_area,
           (2 * s.top + s.bottom) // (2 * s.bottom) AS shown
    FROM fractions
)
SELECT * EXCLUDE (texts, parts, p, a, s, any_total, total, per_area, shown),
       CASE WHEN texts[1] = '' THEN 'missing' WHEN texts[1] = 'Giáthỏathuận' THEN 'negotiable'
            WHEN p.measure = 'money' THEN 'total' WHEN p.measure = 'money/tháng' THEN 'month'
            WHEN p.measure = 'money/m²' THEN 'm2' ELSE 'unreadable' END AS price_basis,
       total::BIGINT AS price_vnd,
       a.top / a.bottom AS area_m2,
       a.top * (10000000000000000 // a.bottom) AS exact_area,
       CASE WHEN per_area BETWEEN 1 AND 1000000000000000 THEN per_area END::BIGINT AS unit_price,
       CASE WHEN shown BETWEEN 1 AND 1000000000000000 THEN shown END::BIGINT AS shown_unit_price,
       try_cast(regexp_extract(texts[4], '^(\d{1,3})Phòngngủ$', 1) AS INTEGER) AS bedroom_count,
       try_cast(regexp_extract(texts[5], '^(\d{1,3})WC$', 1) AS INTEGER) AS toilet_count
FROM money
