-- collapsed_quote_recommendations: reference statement in DuckDB SQL over the views transaction_lines,
-- products and competitor_quotes; used to check the Spark plan of the same name.
WITH quotes AS (
    SELECT s.product_id, p.category, s.total_demand, s.avg_price,
           c.price AS competitor_price, s.revenue
    FROM (
        SELECT product_id,
               CAST(SUM(quantity) AS BIGINT) AS total_demand,
               AVG(price) AS avg_price,
               SUM(price * quantity) AS revenue
        FROM transaction_lines
        WHERE product_id IS NOT NULL
        GROUP BY product_id
    ) s
    JOIN products p ON s.product_id = p.product_id
    LEFT JOIN competitor_quotes c ON s.product_id = c.product_id
),
collapsed AS (
    SELECT product_id,
           MIN(category) AS category,
           MIN(total_demand) AS total_demand,
           MIN(avg_price) AS avg_price,
           MIN(revenue) AS revenue,
           AVG(competitor_price) AS competitor_avg_price
    FROM quotes
    WHERE product_id IS NOT NULL
    GROUP BY product_id
),
inp AS (
    SELECT product_id, category, total_demand, avg_price, competitor_avg_price AS competitor_avg_price
    FROM collapsed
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
)
SELECT product_id, category, total_demand, avg_price, competitor_avg_price, demand_factor, suggested_price FROM scored
