-- Purchase days per customer, cut where more than 30 days pass without one.
WITH days AS (
    SELECT customer_id, transaction_date AS d, SUM(price * quantity) AS spend
    FROM transaction_lines
    WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL AND quantity > 0
    GROUP BY ALL
), firsts AS (
    SELECT a.customer_id, a.d, a.d - MAX(b.d) AS pause,
           ROW_NUMBER() OVER (PARTITION BY a.customer_id ORDER BY a.d) AS cycle
    FROM days a LEFT JOIN days b ON a.customer_id = b.customer_id AND b.d < a.d
    GROUP BY a.customer_id, a.d
    HAVING COALESCE(a.d - MAX(b.d), 31) > 30
)
SELECT f.customer_id, f.cycle, f.d AS first_day, MAX(days.d) AS last_day, COUNT(*) AS purchase_days,
       f.pause AS pause_days, COALESCE(SUM(spend), 0) AS spend
FROM days ASOF JOIN firsts f ON days.customer_id = f.customer_id AND days.d >= f.d
GROUP BY f.customer_id, f.cycle, f.d, f.pause
