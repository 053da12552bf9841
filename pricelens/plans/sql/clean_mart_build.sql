-- One row per sold product of the cleaned sources: one spelling of ids and
-- categories, repeated rows once, unusable rows left out.
WITH catalog AS (
  SELECT DISTINCT nullif(upper(trim(product_id)), '') AS product_id, product_name,
         nullif(lower(trim(category)), '') AS category, list_price
  FROM products
),
kept AS (
  SELECT product_id, min(category) AS category
  FROM catalog
  WHERE product_id IS NOT NULL AND category IS NOT NULL
  GROUP BY product_id
  HAVING count(DISTINCT category) = 1
),
lines AS (
  SELECT DISTINCT transaction_id, nullif(upper(trim(product_id)), '') AS product_id, customer_id, quantity, price,
         transaction_date
  FROM transaction_lines
),
quotes AS (
  SELECT DISTINCT competitor_id, competitor_name, nullif(upper(trim(product_id)), '') AS product_id, price, date_scanned
  FROM competitor_quotes
),
sold AS (
  SELECT product_id, CAST(sum(quantity) AS BIGINT) AS total_demand, avg(price) AS avg_price,
         sum(price * quantity) AS revenue
  FROM lines
  WHERE quantity IS NOT NULL AND price IS NOT NULL
  GROUP BY product_id
)
SELECT product_id, category, total_demand, avg_price,
       (SELECT avg(q.price) FROM quotes q WHERE q.product_id = kept.product_id) AS competitor_price,
       revenue
FROM sold JOIN kept USING (product_id)
