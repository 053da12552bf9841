-- check_not_null: reference statement in DuckDB SQL over the views transaction_lines,
-- products and competitor_quotes; used to check the Spark plan of the same name.
SELECT 'product_id' AS column_name, product_id, category, total_demand, avg_price, competitor_price, revenue FROM mart WHERE product_id IS NULL
UNION ALL
SELECT 'category', product_id, category, total_demand, avg_price, competitor_price, revenue FROM mart WHERE category IS NULL
UNION ALL
SELECT 'total_demand', product_id, category, total_demand, avg_price, competitor_price, revenue FROM mart WHERE total_demand IS NULL
UNION ALL
SELECT 'avg_price', product_id, category, total_demand, avg_price, competitor_price, revenue FROM mart WHERE avg_price IS NULL
