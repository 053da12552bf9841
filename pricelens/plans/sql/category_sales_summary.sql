-- category_sales_summary: reference statement in DuckDB SQL over the views transaction_lines,
-- products and competitor_quotes; used to check the Spark plan of the same name.
WITH sold AS (
    SELECT product_id, CAST(SUM(quantity) AS BIGINT) AS true_demand, SUM(price * quantity) AS true_revenue
    FROM transaction_lines
    WHERE product_id IS NOT NULL
    GROUP BY product_id
),
pairs AS (
    SELECT DISTINCT p.product_id, p.category
    FROM products p
    WHERE p.product_id IN (SELECT product_id FROM sold)
),
grouped AS (
    SELECT c.category, COUNT(*) AS products, CAST(SUM(s.true_demand) AS BIGINT) AS true_demand,
           SUM(s.true_revenue) AS true_revenue
    FROM pairs c JOIN sold s ON c.product_id = s.product_id
    GROUP BY c.category
)
SELECT category, products, true_demand, true_revenue,
       CASE WHEN (SELECT SUM(true_revenue) FROM grouped) <> 0
            THEN true_revenue / (SELECT SUM(true_revenue) FROM grouped) END AS revenue_share
FROM grouped
