-- Every pair of word sets compared in full.
WITH listed AS (
    SELECT DISTINCT product_id,
           list_sort(list_distinct(regexp_extract_all(lower(product_name), '[\p{L}\p{Nd}]+'))) AS words
    FROM products
    WHERE product_name IS NOT NULL AND product_id IS NOT NULL
), sets AS (
    SELECT DISTINCT words FROM listed WHERE len(words) > 0
), compared AS (
    SELECT a.words AS words_a, b.words AS words_b, len(list_intersect(a.words, b.words)) AS shared
    FROM sets a JOIN sets b ON 5 * len(a.words) >= 4 * len(b.words) AND 5 * len(b.words) >= 4 * len(a.words)
)
SELECT a.product_id AS product_a, b.product_id AS product_b,
       MAX(shared / (len(words_a) + len(words_b) - shared)) AS similarity
FROM compared
JOIN listed a ON a.words = words_a
JOIN listed b ON b.words = words_b AND a.product_id < b.product_id
WHERE 5 * shared >= 4 * (len(words_a) + len(words_b) - shared)
GROUP BY ALL
