-- revenue_rollup: reference statement in DuckDB SQL over the views transaction_lines,
-- products and competitor_quotes; used to check the Spark plan of the same name.
SELECT product_id,
       COALESCE(SUM(price * quantity), CAST(0 AS DOUBLE)) AS revenue
FROM transaction_lines
WHERE product_id IS NOT NULL
GROUP BY product_id
