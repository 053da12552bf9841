-- collapse_quotes: reference statement in DuckDB SQL over the views transaction_lines,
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
)
SELECT product_id, category, total_demand, avg_price, revenue, competitor_avg_price FROM collapsed
