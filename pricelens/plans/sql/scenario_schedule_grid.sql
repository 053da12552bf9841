-- scenario_schedule_grid: reference statement in DuckDB SQL over the views transaction_lines,
-- products and competitor_quotes; used to check the Spark plan of the same name.
SELECT product_id, category, multiplier, CAST(period AS INTEGER) AS period, cashflows[period + 1] AS cashflow
FROM (
    SELECT product_id, category, g.multiplier, [CAST(-1000 AS DOUBLE), (revenue * CAST(0.8 AS DOUBLE)) * g.multiplier, (revenue * (CAST(0.8 AS DOUBLE) + 1 * CAST(0.05 AS DOUBLE))) * g.multiplier, (revenue * (CAST(0.8 AS DOUBLE) + 2 * CAST(0.05 AS DOUBLE))) * g.multiplier, (revenue * (CAST(0.8 AS DOUBLE) + 3 * CAST(0.05 AS DOUBLE))) * g.multiplier, (revenue * (CAST(0.8 AS DOUBLE) + 4 * CAST(0.05 AS DOUBLE))) * g.multiplier] AS cashflows
    FROM mart, (SELECT i / 20.0 AS multiplier FROM range(10, 31) r(i)) g
), range(0, 6) r(period)
