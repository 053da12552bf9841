-- The pricing mart over tables named transactions, products and competitors:
-- per sold catalog product and category, total demand, mean line price, mean
-- competitor quote and revenue. The sums carry the fan-out m * max(n, 1) of
-- joining sale lines to the m catalog rows and the n quotes of the product;
-- every input is reduced to product grain before the joins, so the fan-out is
-- a multiplication instead of a join that repeats rows.
WITH sales AS (
    SELECT product_id,
           SUM(quantity) AS demand,
           AVG(price) AS avg_price,
           SUM(price * quantity) AS revenue
    FROM transactions
    WHERE product_id IS NOT NULL
    GROUP BY product_id
),
catalog AS (
    SELECT product_id, category, COUNT(*) AS m
    FROM products
    WHERE product_id IS NOT NULL
    GROUP BY product_id, category
),
quotes AS (
    SELECT product_id, COUNT(*) AS n, AVG(price) AS competitor_price
    FROM competitors
    WHERE product_id IS NOT NULL
    GROUP BY product_id
)
SELECT s.product_id,
       c.category,
       c.m * GREATEST(COALESCE(q.n, 0), 1) * s.demand AS total_demand,
       s.avg_price,
       q.competitor_price,
       CAST(c.m * GREATEST(COALESCE(q.n, 0), 1) AS DOUBLE) * s.revenue AS revenue
FROM sales s
JOIN catalog c ON s.product_id = c.product_id
LEFT JOIN quotes q ON s.product_id = q.product_id
