-- Share of each category's true revenue held by its twenty best products and by the best one.
WITH sold AS (
    SELECT DISTINCT p.product_id, p.category, t.revenue
    FROM products p
    JOIN (SELECT product_id, COALESCE(SUM(price * quantity), 0) AS revenue
          FROM transaction_lines GROUP BY product_id) t USING (product_id)
),
sorted AS (
    SELECT category, list(revenue ORDER BY revenue DESC) AS revenues FROM sold GROUP BY category
)
SELECT category,
       len(revenues) AS products,
       list_sum(revenues) AS revenue,
       list_sum(revenues[1:20]) AS top_revenue,
       CASE WHEN list_sum(revenues) >= 0.005 THEN list_sum(revenues[1:20]) / list_sum(revenues) END AS top_share,
       CASE WHEN list_sum(revenues) >= 0.005 THEN revenues[1] / list_sum(revenues) END AS leader_share
FROM sorted
