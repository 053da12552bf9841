-- transactions_preview: reference statement in DuckDB SQL over the views transaction_lines,
-- products and competitor_quotes; used to check the Spark plan of the same name.
SELECT *
FROM transaction_lines
ORDER BY transaction_id ASC NULLS FIRST, product_id ASC NULLS FIRST, customer_id ASC NULLS FIRST,
         quantity ASC NULLS FIRST, price ASC NULLS FIRST, transaction_date ASC NULLS FIRST
LIMIT 5
