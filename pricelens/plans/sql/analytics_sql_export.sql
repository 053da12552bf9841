-- analytics_sql_export: reference statement in DuckDB SQL over the views transaction_lines,
-- products and competitor_quotes; used to check the Spark plan of the same name.
SELECT product_id, category, total_demand, avg_price, competitor_price, revenue FROM mart
