-- Per product: sale lines settled from all their delivered versions.
WITH versions AS (
  SELECT DISTINCT transaction_id, product_id, customer_id, transaction_date, quantity, price FROM transaction_lines
),
ranked AS (
  SELECT *, row_number() OVER line_by_price AS place, count(*) OVER line AS n,
         -- A quantity and its opposite: as many distinct quantities as sizes means there is none.
         count(DISTINCT nullif(quantity, 0)) OVER line > count(DISTINCT abs(nullif(quantity, 0))) OVER line AS void
  FROM versions
  WINDOW line AS (PARTITION BY transaction_id, product_id, customer_id, transaction_date),
         line_by_price AS (PARTITION BY transaction_id, product_id, customer_id, transaction_date
                           ORDER BY price NULLS LAST, quantity NULLS LAST)
)
SELECT product_id,
       count(*) FILTER (WHERE NOT void) AS lines,
       count(*) FILTER (WHERE void) AS void_lines,
       count(*) FILTER (WHERE NOT void AND n > 1) AS corrected_lines,
       CAST(coalesce(sum(quantity) FILTER (WHERE NOT void), 0) AS BIGINT) AS units,
       coalesce(sum(price * quantity) FILTER (WHERE NOT void), 0.0) AS revenue
FROM ranked
WHERE place = 1 AND product_id IS NOT NULL
GROUP BY product_id
