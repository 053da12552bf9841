-- streaming_quote_averages: reference statement in DuckDB SQL over the views transaction_lines,
-- products and competitor_quotes; used to check the Spark plan of the same name.
-- After the whole stream is read, the result equals the batch query competitor_avg_price.
SELECT product_id, AVG(price) AS competitor_avg_price
FROM competitor_quotes
WHERE product_id IS NOT NULL
GROUP BY product_id
