-- competitor_company_summary: reference statement in DuckDB SQL over the views transaction_lines,
-- products and competitor_quotes; used to check the Spark plan of the same name.
WITH own AS (
    SELECT product_id, AVG(price) AS own_price
    FROM transaction_lines
    WHERE product_id IS NOT NULL
    GROUP BY product_id
)
SELECT q.competitor_name,
       COUNT(*) AS quote_rows,
       COUNT(DISTINCT q.product_id) AS quoted_products,
       AVG(q.price) AS mean_quote_price,
       AVG(CASE WHEN q.price IS NOT NULL AND o.own_price IS NOT NULL AND o.own_price <> 0
                THEN q.price / o.own_price END) AS mean_price_ratio
FROM competitor_quotes q
LEFT JOIN own o ON q.product_id = o.product_id
GROUP BY q.competitor_name
