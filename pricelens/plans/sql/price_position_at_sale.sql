-- Each sale line next to the lowest quote of the latest day quoted up to the sale.
WITH daily AS (
    SELECT product_id, date_scanned, MIN(price) AS market
    FROM competitor_quotes
    WHERE product_id IS NOT NULL AND date_scanned IS NOT NULL AND price > 0
    GROUP BY ALL
)
SELECT t.product_id,
       COUNT(*) AS sale_lines,
       COUNT(market) AS matched_lines,
       COUNT(*) FILTER (t.price < market) AS cheaper_lines,
       SUM(t.price) FILTER (market IS NOT NULL) / SUM(market) AS price_ratio
FROM transaction_lines t
ASOF LEFT JOIN daily d ON t.product_id = d.product_id AND t.transaction_date >= d.date_scanned
WHERE t.product_id IS NOT NULL AND t.transaction_date IS NOT NULL AND t.price IS NOT NULL
GROUP BY t.product_id
