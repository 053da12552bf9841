-- mart_quality_tests: reference statement in DuckDB SQL over the views transaction_lines,
-- products and competitor_quotes; used to check the Spark plan of the same name.
WITH report AS (
SELECT 'not_null' AS rule, 'product_id' AS column_name, COUNT(*) FILTER (WHERE product_id IS NULL) AS failures FROM mart
UNION ALL
SELECT 'not_null', 'category', COUNT(*) FILTER (WHERE category IS NULL) FROM mart
UNION ALL
SELECT 'not_null', 'total_demand', COUNT(*) FILTER (WHERE total_demand IS NULL) FROM mart
UNION ALL
SELECT 'not_null', 'avg_price', COUNT(*) FILTER (WHERE avg_price IS NULL) FROM mart
UNION ALL
SELECT 'unique', 'product_id', COUNT(*) FROM (
    SELECT product_id FROM mart WHERE product_id IS NOT NULL GROUP BY product_id HAVING COUNT(*) > 1
)
)
SELECT rule, column_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM report
