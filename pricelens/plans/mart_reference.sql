-- What the pricing mart holds, stated from its definition; shared by the reference statements.
-- A product has m catalog rows in a category and n quotes. Its sums count m * max(n, 1) times,
-- its mean prices are plain means.
mart_counts AS (
    SELECT sold.*, listed.category, listed.catalog_rows, COALESCE(quoted.quote_rows, 0) AS quote_rows,
           quoted.mean_quote
    FROM (SELECT product_id, COUNT(*) AS sale_lines, SUM(quantity) AS units, AVG(price) AS mean_price,
                 SUM(price * quantity) AS takings
          FROM transaction_lines GROUP BY product_id) AS sold
    JOIN (SELECT product_id, category, COUNT(*) AS catalog_rows
          FROM products GROUP BY product_id, category) AS listed USING (product_id)
    LEFT JOIN (SELECT product_id, COUNT(*) AS quote_rows, AVG(price) AS mean_quote
               FROM competitor_quotes GROUP BY product_id) AS quoted USING (product_id)
),
mart AS (
    SELECT product_id,
           category,
           CAST(units * catalog_rows * GREATEST(quote_rows, 1) AS BIGINT) AS total_demand,
           mean_price AS avg_price,
           mean_quote AS competitor_price,
           takings * catalog_rows * GREATEST(quote_rows, 1) AS revenue
    FROM mart_counts
)
