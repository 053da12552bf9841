-- competitor_price_gap: reference statement in DuckDB SQL over the views transaction_lines,
-- products and competitor_quotes; used to check the Spark plan of the same name.
SELECT product_id, category, avg_price, competitor_price, avg_price / competitor_price - 1 AS gap_ratio
FROM mart
WHERE avg_price IS NOT NULL AND competitor_price IS NOT NULL AND competitor_price <> 0
