-- sales_catalog_join: reference statement in DuckDB SQL over the views transaction_lines,
-- products and competitor_quotes; used to check the Spark plan of the same name.
SELECT t.transaction_id, t.product_id, t.customer_id, t.quantity, t.price, t.transaction_date,
       p.product_name, p.category, p.list_price
FROM transaction_lines t
JOIN products p ON t.product_id = p.product_id
