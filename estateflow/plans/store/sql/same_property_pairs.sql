-- uses: worded_offers
SELECT a.id AS id_a, b.id AS id_b, len(list_intersect(a.words, b.words))::INTEGER AS shared_words,
       list_unique(a.words || b.words)::INTEGER AS all_words
FROM worded_offers a JOIN worded_offers b USING (deal, address, area)
WHERE a.id < b.id AND shared_words > 0 AND 5 * shared_words >= 4 * all_words
