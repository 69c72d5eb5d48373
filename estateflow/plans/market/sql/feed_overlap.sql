WITH posts AS (
    SELECT *, count(*) OVER (PARTITION BY feed) AS held
    FROM (SELECT DISTINCT feed, title, address, price, area, date FROM listings)
    WHERE date IS NOT NULL AND title <> '' AND address <> '' AND price <> '' AND area <> ''
)
SELECT a.feed AS feed_a, b.feed AS feed_b, count(*) AS shared_posts, a.held AS posts_a, b.held AS posts_b,
       count(*) / least(a.held, b.held) AS containment
FROM posts a JOIN posts b USING (title, address, price, area, date)
WHERE a.feed < b.feed
GROUP BY a.feed, b.feed, a.held, b.held
