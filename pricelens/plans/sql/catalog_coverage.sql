-- catalog_coverage: reference statement in DuckDB SQL over the views transaction_lines,
-- products and competitor_quotes; used to check the Spark plan of the same name.
WITH ids AS (SELECT DISTINCT product_id FROM products WHERE product_id IS NOT NULL),
sold AS (SELECT DISTINCT product_id FROM transaction_lines WHERE product_id IN (SELECT product_id FROM ids)),
quote_counts AS (
    SELECT product_id, COUNT(*) AS n FROM competitor_quotes WHERE product_id IS NOT NULL GROUP BY product_id
)
SELECT
    (SELECT COUNT(*) FROM ids) AS catalog_ids,
    (SELECT COUNT(*) FROM sold) AS sold_ids,
    (SELECT COUNT(*) FROM ids) - (SELECT COUNT(*) FROM sold) AS unsold_ids,
    (SELECT COUNT(*) FROM ids WHERE product_id IN (SELECT product_id FROM quote_counts)) AS quoted_ids,
    (SELECT COUNT(*) FROM sold WHERE product_id NOT IN (SELECT product_id FROM quote_counts)) AS sold_unquoted_ids,
    (SELECT COUNT(*) FROM sold s JOIN quote_counts q ON s.product_id = q.product_id WHERE q.n >= 2) AS multi_quote_ids,
    (SELECT COUNT(DISTINCT product_id) FROM transaction_lines
        WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM ids)) AS orphan_sale_ids,
    (SELECT COUNT(*) FROM transaction_lines
        WHERE product_id IS NULL OR product_id NOT IN (SELECT product_id FROM ids)) AS orphan_sale_lines
