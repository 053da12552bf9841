-- quote_grain_quality: reference statement in DuckDB SQL over the views transaction_lines,
-- products and competitor_quotes; used to check the Spark plan of the same name.
WITH quotes AS (
    SELECT s.product_id, p.category, s.total_demand, s.avg_price,
           c.price AS competitor_price, s.revenue
    FROM (
        SELECT product_id,
               CAST(SUM(quantity) AS BIGINT) AS total_demand,
               AVG(price) AS avg_price,
               SUM(price * quantity) AS revenue
        FROM transaction_lines
        WHERE product_id IS NOT NULL
        GROUP BY product_id
    ) s
    JOIN products p ON s.product_id = p.product_id
    LEFT JOIN competitor_quotes c ON s.product_id = c.product_id
),
report AS (
SELECT 'not_null' AS rule, 'product_id' AS column_name, COUNT(*) FILTER (WHERE product_id IS NULL) AS failures FROM quotes
UNION ALL
SELECT 'not_null', 'category', COUNT(*) FILTER (WHERE category IS NULL) FROM quotes
UNION ALL
SELECT 'not_null', 'total_demand', COUNT(*) FILTER (WHERE total_demand IS NULL) FROM quotes
UNION ALL
SELECT 'not_null', 'avg_price', COUNT(*) FILTER (WHERE avg_price IS NULL) FROM quotes
UNION ALL
SELECT 'unique', 'product_id', COUNT(*) FROM (
    SELECT product_id FROM quotes WHERE product_id IS NOT NULL GROUP BY product_id HAVING COUNT(*) > 1
)
)
SELECT rule, column_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM report
