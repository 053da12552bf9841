-- Age of each sold product's newest priced quote at its newest sale.
SELECT product_id, newest_sale, newest_quote,
       newest_sale - newest_quote AS quote_age_days,
       newest_sale - newest_quote > 30 AS stale
FROM (SELECT product_id, MAX(transaction_date) AS newest_sale
      FROM transaction_lines WHERE product_id IS NOT NULL GROUP BY product_id)
LEFT JOIN (SELECT product_id, MAX(date_scanned) AS newest_quote
           FROM competitor_quotes WHERE price IS NOT NULL GROUP BY product_id) USING (product_id)
