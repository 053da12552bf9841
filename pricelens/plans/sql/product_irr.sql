-- product_irr: reference statement in DuckDB SQL over the views transaction_lines,
-- products and competitor_quotes; used to check the Spark plan of the same name.
WITH RECURSIVE flows AS (
    SELECT product_id, category, revenue,
           revenue * CAST(0.8 AS DOUBLE) AS c1,
           revenue * (CAST(0.8 AS DOUBLE) + 1 * CAST(0.05 AS DOUBLE)) AS c2,
           revenue * (CAST(0.8 AS DOUBLE) + 2 * CAST(0.05 AS DOUBLE)) AS c3,
           revenue * (CAST(0.8 AS DOUBLE) + 3 * CAST(0.05 AS DOUBLE)) AS c4,
           revenue * (CAST(0.8 AS DOUBLE) + 4 * CAST(0.05 AS DOUBLE)) AS c5
    FROM mart
),
solve(product_id, category, revenue, c1, c2, c3, c4, c5, x, k) AS (
    SELECT product_id, category, revenue, c1, c2, c3, c4, c5,
           CASE WHEN c1 > 0 AND c2 > 0 AND c3 > 0 AND c4 > 0 AND c5 > 0 THEN LEAST(POWER(1000.0 / c1, 1.0 / 1), POWER(1000.0 / c2, 1.0 / 2), POWER(1000.0 / c3, 1.0 / 3), POWER(1000.0 / c4, 1.0 / 4), POWER(1000.0 / c5, 1.0 / 5)) END,
           0
    FROM flows
    UNION ALL
    SELECT product_id, category, revenue, c1, c2, c3, c4, c5,
           x - ((((((c5) * x + c4) * x + c3) * x + c2) * x + c1) * x - CAST(1000 AS DOUBLE)) / (((((c5 * 5) * x + c4 * 4) * x + c3 * 3) * x + c2 * 2) * x + c1 * 1),
           k + 1
    FROM solve
    WHERE k < 12
),
solved AS (
    SELECT product_id, category, revenue, 1.0 / x - 1.0 AS irr FROM solve WHERE k = 12
)
SELECT product_id, category, revenue, irr FROM solved
