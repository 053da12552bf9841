-- product_headline: reference statement in DuckDB SQL over the views transaction_lines,
-- products and competitor_quotes; used to check the Spark plan of the same name.
WITH inp AS (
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
)
SELECT product_id, category, suggested_price, revenue FROM headline
