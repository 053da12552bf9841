-- product_detail_panels: reference statement in DuckDB SQL over the views transaction_lines,
-- products and competitor_quotes; used to check the Spark plan of the same name.
WITH RECURSIVE inp AS (
    SELECT product_id, category, total_demand, avg_price, competitor_price AS competitor_avg_price
    FROM mart
),
means AS (
    SELECT category, AVG(total_demand) AS category_avg_demand
    FROM inp
    WHERE category IS NOT NULL
    GROUP BY category
),
factored AS (
    SELECT i.*, m.category_avg_demand,
           i.total_demand / (CASE WHEN m.category_avg_demand = 0 THEN CAST(1 AS DOUBLE)
                                  ELSE m.category_avg_demand END) AS demand_factor,
           COALESCE(i.competitor_avg_price, i.avg_price) AS benchmark_price
    FROM inp i
    LEFT JOIN means m ON i.category = m.category
),
bounded AS (
    SELECT *,
           benchmark_price * CAST(0.6 AS DOUBLE) + avg_price * CAST(0.4 AS DOUBLE) AS suggested_base,
           (benchmark_price * CAST(0.6 AS DOUBLE) + avg_price * CAST(0.4 AS DOUBLE))
               * (CAST(1 AS DOUBLE) + CAST(0.1 AS DOUBLE) * (demand_factor - CAST(1 AS DOUBLE))) AS adjusted_price,
           avg_price * CAST(0.9 AS DOUBLE) AS min_price,
           benchmark_price * CAST(1.1 AS DOUBLE) AS max_price
    FROM factored
),
floored AS (
    SELECT *,
           CASE WHEN min_price IS NOT NULL AND adjusted_price < min_price THEN min_price
                ELSE adjusted_price END AS after_floor
    FROM bounded
),
scored AS (
    SELECT *,
           CASE WHEN adjusted_price IS NULL THEN NULL
                WHEN max_price IS NOT NULL AND after_floor > max_price THEN max_price
                ELSE after_floor END AS suggested_price
    FROM floored
),
attached AS (
    SELECT m.product_id, m.category, m.total_demand, m.avg_price, m.competitor_price, m.revenue, r.suggested_price
    FROM mart m
    LEFT JOIN scored r ON m.product_id = r.product_id
),
served AS (
    SELECT * FROM attached WHERE category IS NOT NULL AND total_demand IS NOT NULL
),
headline AS (
    SELECT * FROM (
        SELECT *, ROW_NUMBER() OVER (
            PARTITION BY product_id ORDER BY category ASC, suggested_price ASC NULLS LAST) AS rn
        FROM served
    ) WHERE rn = 1
),
flows AS (
    SELECT product_id,
           revenue * CAST(0.8 AS DOUBLE) AS c1,
           revenue * (CAST(0.8 AS DOUBLE) + 1 * CAST(0.05 AS DOUBLE)) AS c2,
           revenue * (CAST(0.8 AS DOUBLE) + 2 * CAST(0.05 AS DOUBLE)) AS c3,
           revenue * (CAST(0.8 AS DOUBLE) + 3 * CAST(0.05 AS DOUBLE)) AS c4,
           revenue * (CAST(0.8 AS DOUBLE) + 4 * CAST(0.05 AS DOUBLE)) AS c5
    FROM headline
),
solve(product_id, c1, c2, c3, c4, c5, x, k) AS (
    SELECT product_id, c1, c2, c3, c4, c5,
           CASE WHEN c1 > 0 AND c2 > 0 AND c3 > 0 AND c4 > 0 AND c5 > 0 THEN LEAST(POWER(1000.0 / c1, 1.0 / 1), POWER(1000.0 / c2, 1.0 / 2), POWER(1000.0 / c3, 1.0 / 3), POWER(1000.0 / c4, 1.0 / 4), POWER(1000.0 / c5, 1.0 / 5)) END,
           0
    FROM flows
    UNION ALL
    SELECT product_id, c1, c2, c3, c4, c5,
           x - ((((((c5) * x + c4) * x + c3) * x + c2) * x + c1) * x - CAST(1000 AS DOUBLE)) / (((((c5 * 5) * x + c4 * 4) * x + c3 * 3) * x + c2 * 2) * x + c1 * 1),
           k + 1
    FROM solve
    WHERE k < 12
),
solved AS (
    SELECT product_id, 1.0 / x - 1.0 AS irr FROM solve WHERE k = 12
)
SELECT h.product_id, h.category, h.total_demand, h.avg_price, h.competitor_price, h.revenue, h.suggested_price,
       printf('$%.2f', (CASE WHEN ABS(h.suggested_price) < 1e13 THEN SIGN(h.suggested_price) * FLOOR(ABS(h.suggested_price) * 100.0 + 0.5) / 100.0 + 0.0 ELSE h.suggested_price END)) AS suggested_price_text,
       s.irr,
       printf('%.2f%%', (CASE WHEN ABS(s.irr * 100.0) < 1e13 THEN SIGN(s.irr * 100.0) * FLOOR(ABS(s.irr * 100.0) * 100.0 + 0.5) / 100.0 + 0.0 ELSE s.irr * 100.0 END)) AS irr_text
FROM headline h
JOIN solved s ON h.product_id = s.product_id
