-- unsold_catalog_products: reference statement in DuckDB SQL over the views transaction_lines,
-- products and competitor_quotes; used to check the Spark plan of the same name.
SELECT p.product_id, p.product_name, p.category, p.list_price
FROM products p
WHERE NOT EXISTS (SELECT 1 FROM transaction_lines t WHERE t.product_id = p.product_id)
