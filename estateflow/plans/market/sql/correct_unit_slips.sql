-- uses: priced_listings
WITH trials AS (
    SELECT *, ((2 * unit_price::HUGEINT * (10 ** (power + 3))::HUGEINT + 1000) // 2000)::BIGINT AS shifted
    FROM (SELECT *, unnest([-3, -2, -1, 0, 1, 2, 3]) AS power FROM priced_listings WHERE is_outlier)
), fitting AS (
    SELECT id, power, shifted,
           CASE WHEN shown_unit_price IS NULL THEN 'district_median' ELSE 'shown_unit_price' END AS evidence
    FROM trials
    WHERE CASE WHEN shown_unit_price IS NULL THEN shifted BETWEEN group_median / 2 AND group_median * 2
               ELSE 20::HUGEINT * abs(shifted - shown_unit_price) <= shown_unit_price END
)
SELECT id, unit_price, power, shifted AS corrected_unit_price, coalesce(evidence, 'none') AS evidence
FROM priced_listings LEFT JOIN fitting USING (id) WHERE is_outlier
