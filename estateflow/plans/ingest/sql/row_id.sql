-- uses: delivered_cards
SELECT feed, count(*) AS cards, count(*) AS ids FROM delivered_cards GROUP BY feed
