-- A category's basket gets cheaper along straight lines, ever less steeply. The cut at which it fits
-- its budget is therefore the largest of the cuts at which any of these lines meets the budget.
WITH means AS (
    SELECT category, AVG(total_demand) AS mean_demand FROM mart GROUP BY category
), adjusted AS (
    SELECT product_id, category, avg_price, COALESCE(competitor_price, avg_price) AS benchmark,
           (0.6::DOUBLE * benchmark + 0.4::DOUBLE * avg_price)
               * (1 + 0.1::DOUBLE * (total_demand / IF(mean_demand = 0, 1, mean_demand) - 1)) AS price
    FROM mart JOIN means USING (category)
), priced AS (
    SELECT a.product_id, category, avg_price, GREATEST(COALESCE(demand, 0), 0)::BIGINT AS units,
           LEAST(GREATEST(price, 0.9::DOUBLE * avg_price), 1.1::DOUBLE * benchmark) AS suggested_price,
           LEAST(suggested_price, 0.9::DOUBLE * avg_price) AS lowest
    FROM adjusted a
    LEFT JOIN (SELECT product_id, SUM(quantity) AS demand FROM transaction_lines GROUP BY ALL) d ON a.product_id = d.product_id
    WHERE price IS NOT NULL AND suggested_price > 0 AND avg_price > 0
), lines AS (
    SELECT category,
           SUM(units * suggested_price) OVER falling AS falling,
           SUM(units * lowest) OVER whole - SUM(units * lowest) OVER falling AS fixed,
           SUM(units * avg_price) OVER whole AS budget
    FROM priced
    WINDOW whole AS (PARTITION BY category),
           falling AS (PARTITION BY category ORDER BY lowest / suggested_price)
), cuts AS (
    SELECT category, GREATEST(MAX(1 - (budget - fixed) / falling) FILTER (falling > 0), 0) AS cut
    FROM lines GROUP BY category
)
SELECT product_id, category, units, suggested_price, cut, GREATEST(lowest, suggested_price * (1 - cut)) AS final_price
FROM priced JOIN cuts USING (category)
