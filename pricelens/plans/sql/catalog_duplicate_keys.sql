-- catalog_duplicate_keys: reference statement in DuckDB SQL over the views transaction_lines,
-- products and competitor_quotes; used to check the Spark plan of the same name.
WITH whole_rows AS (
    SELECT product_id, product_name, category, list_price, COUNT(*) AS copies
    FROM products
    GROUP BY product_id, product_name, category, list_price
)
SELECT product_id,
       CAST(SUM(copies) AS BIGINT) AS catalog_rows,
       COUNT(DISTINCT category) AS category_count,
       COUNT(*) AS distinct_rows
FROM whole_rows
GROUP BY product_id
HAVING SUM(copies) > 1
