-- Least-squares slopes of log monthly units on log monthly price and on time, per product.
WITH monthly AS (
    SELECT product_id, date_diff('month', DATE '2000-01-01', transaction_date) AS month,
           SUM(quantity) AS units, AVG(price) AS price
    FROM transaction_lines
    WHERE transaction_date IS NOT NULL AND quantity IS NOT NULL AND price IS NOT NULL
    GROUP BY ALL HAVING SUM(quantity) > 0 AND AVG(price) > 0
),
fitted AS (
    SELECT product_id, COUNT(*) AS months, MIN(price) AS low, MAX(price) AS high,
           covar_pop(ln(units), ln(price)) AS with_price, var_pop(ln(price)) AS price_spread,
           covar_pop(ln(units), month) AS with_time, var_pop(month) AS time_spread
    FROM monthly GROUP BY product_id
)
SELECT product_id, COALESCE(months, 0) AS months,
       CASE WHEN months >= 3 AND high >= 1.01 * low THEN with_price / price_spread END AS elasticity,
       CASE WHEN months >= 3 THEN with_time / time_spread END AS trend
FROM (SELECT DISTINCT product_id FROM transaction_lines WHERE product_id IS NOT NULL)
LEFT JOIN fitted USING (product_id)
