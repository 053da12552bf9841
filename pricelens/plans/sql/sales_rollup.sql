-- sales_rollup: reference statement in DuckDB SQL over the views transaction_lines,
-- products and competitor_quotes; used to check the Spark plan of the same name.
SELECT product_id,
       COALESCE(CAST(SUM(quantity) AS BIGINT), 0) AS total_demand,
       AVG(price) AS avg_price
FROM transaction_lines
WHERE product_id IS NOT NULL
GROUP BY product_id
