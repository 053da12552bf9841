-- line_revenue: reference statement in DuckDB SQL over the views transaction_lines,
-- products and competitor_quotes; used to check the Spark plan of the same name.
SELECT transaction_id, product_id, customer_id, quantity, price, transaction_date,
       price * quantity AS revenue
FROM transaction_lines
