-- check_unique: reference statement in DuckDB SQL over the views transaction_lines,
-- products and competitor_quotes; used to check the Spark plan of the same name.
SELECT product_id, COUNT(*) AS n_rows
FROM mart
WHERE product_id IS NOT NULL
GROUP BY product_id
HAVING COUNT(*) > 1
