-- fanout_audit: reference statement in DuckDB SQL over the views transaction_lines,
-- products and competitor_quotes; used to check the Spark plan of the same name.
WITH truth AS (
    SELECT product_id, CAST(SUM(quantity) AS BIGINT) AS true_demand, SUM(price * quantity) AS true_revenue
    FROM transaction_lines WHERE product_id IS NOT NULL GROUP BY product_id
),
counts AS (
    SELECT j.product_id, j.category,
           (SELECT COUNT(*) FROM products p WHERE p.product_id = j.product_id
                AND p.category IS NOT DISTINCT FROM j.category)
           * GREATEST((SELECT COUNT(*) FROM competitor_quotes c WHERE c.product_id = j.product_id), 1) AS fanout
    FROM mart j
)
SELECT m.product_id, m.category, CAST(c.fanout AS BIGINT) AS fanout, m.total_demand, t.true_demand,
       m.revenue, t.true_revenue
FROM mart m
JOIN counts c ON m.product_id = c.product_id AND m.category IS NOT DISTINCT FROM c.category
JOIN truth t ON m.product_id = t.product_id
