-- cashflow_projection: reference statement in DuckDB SQL over the views transaction_lines,
-- products and competitor_quotes; used to check the Spark plan of the same name.
SELECT product_id, category, revenue, [CAST(-1000 AS DOUBLE), revenue * CAST(0.8 AS DOUBLE), revenue * (CAST(0.8 AS DOUBLE) + 1 * CAST(0.05 AS DOUBLE)), revenue * (CAST(0.8 AS DOUBLE) + 2 * CAST(0.05 AS DOUBLE)), revenue * (CAST(0.8 AS DOUBLE) + 3 * CAST(0.05 AS DOUBLE)), revenue * (CAST(0.8 AS DOUBLE) + 4 * CAST(0.05 AS DOUBLE))] AS cashflows FROM mart
