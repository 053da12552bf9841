-- fanout_row_counts: reference statement in DuckDB SQL over the views transaction_lines,
-- products and competitor_quotes; used to check the Spark plan of the same name.
SELECT product_id,
       category,
       sale_lines,
       catalog_rows,
       quote_rows,
       CAST(sale_lines * catalog_rows * GREATEST(quote_rows, 1) AS BIGINT) AS joined_rows
FROM mart_counts
