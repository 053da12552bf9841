-- product_metrics: reference statement in DuckDB SQL over the views transaction_lines,
-- products and competitor_quotes; used to check the Spark plan of the same name.
WITH metrics AS (
    SELECT s.product_id, s.total_demand, s.avg_price, s.revenue,
           p.category, p.list_price, q.competitor_avg_price
    FROM (
        SELECT product_id,
               COALESCE(CAST(SUM(quantity) AS BIGINT), 0) AS total_demand,
               AVG(price) AS avg_price,
               COALESCE(SUM(price * quantity), CAST(0 AS DOUBLE)) AS revenue
        FROM transaction_lines
        WHERE product_id IS NOT NULL
        GROUP BY product_id
    ) s
    LEFT JOIN products p ON s.product_id = p.product_id
    LEFT JOIN (
        SELECT product_id, AVG(price) AS competitor_avg_price
        FROM competitor_quotes
        WHERE product_id IS NOT NULL
        GROUP BY product_id
    ) q ON s.product_id = q.product_id
)
SELECT * FROM metrics
