-- uses: worded_offers, same_property_pairs
WITH RECURSIVE edges AS (
    SELECT id_a, id_b FROM same_property_pairs UNION ALL SELECT id_b, id_a FROM same_property_pairs
), reached AS (
    SELECT id, id AS other FROM worded_offers
    UNION
    SELECT id, id_b FROM reached JOIN edges ON other = id_a
), offers AS (
    SELECT deal, address, area, title, min(other) AS root FROM worded_offers JOIN reached USING (id) GROUP BY ALL
)
SELECT id, coalesce(root, id) AS property_id, count(*) OVER (PARTITION BY property_id) AS listing_count
FROM listings LEFT JOIN feeds USING (feed) LEFT JOIN offers USING (deal, address, area, title)
