-- uses: time_on_market
WITH spells AS (FROM time_on_market JOIN feeds USING (feed)),
steps AS (
    SELECT e.deal, e.city, e.days_listed, count(*) AS at_risk,
           count(*) FILTER (s.days_listed = e.days_listed AND NOT s.is_open) AS ended
    FROM (SELECT DISTINCT deal, city, days_listed FROM spells WHERE NOT is_open) e
    JOIN spells s ON s.deal = e.deal AND s.city = e.city AND s.days_listed >= e.days_listed
    GROUP BY ALL
)
SELECT *, product(1 - ended / at_risk) OVER (PARTITION BY deal, city ORDER BY days_listed) AS survival FROM steps
