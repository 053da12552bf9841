-- orphan_product_sales: reference statement in DuckDB SQL over the views transaction_lines,
-- products and competitor_quotes; used to check the Spark plan of the same name.
SELECT t.product_id,
       COUNT(*) AS sale_lines,
       CAST(SUM(t.quantity) AS BIGINT) AS total_demand,
       SUM(t.price * t.quantity) AS revenue
FROM transaction_lines t
WHERE t.product_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = t.product_id)
GROUP BY t.product_id
