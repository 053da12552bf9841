-- raw_ingest: reference statement in DuckDB SQL over the views transaction_lines,
-- products and competitor_quotes; used to check the Spark plan of the same name.
SELECT 'transaction_lines' AS table_name, COUNT(*) AS rows_read, COUNT(*) AS rows_written FROM transaction_lines
UNION ALL
SELECT 'products', COUNT(*), COUNT(*) FROM products
UNION ALL
SELECT 'competitor_quotes', COUNT(*), COUNT(*) FROM competitor_quotes
