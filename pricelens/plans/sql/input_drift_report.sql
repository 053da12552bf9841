-- Population stability index of each input between one month and the month before.
WITH readings AS (
    SELECT 'sale_price' AS feature, transaction_date AS day, price AS reading FROM transaction_lines
    UNION ALL SELECT 'quantity', transaction_date, quantity FROM transaction_lines
    UNION ALL SELECT 'quote_price', date_scanned, price FROM competitor_quotes
),
binned AS (
    SELECT feature, CAST(date_trunc('month', day) AS DATE) AS month,
           CASE WHEN reading IS NULL THEN 0 WHEN reading <= 0 THEN 1 WHEN reading <= 1 THEN 2 WHEN reading <= 2 THEN 3
                WHEN reading <= 5 THEN 4 WHEN reading <= 10 THEN 5 WHEN reading <= 20 THEN 6 WHEN reading <= 50 THEN 7
                WHEN reading <= 100 THEN 8 ELSE 9 END AS bin
    FROM readings WHERE day IS NOT NULL
),
months AS (
    SELECT feature, month, COUNT(*) AS n_rows,
           LAG(month) OVER (PARTITION BY feature ORDER BY month) AS earlier
    FROM binned GROUP BY feature, month
),
shares AS (
    SELECT m.feature, m.month, b.bin,
           ((SELECT COUNT(*) FROM binned x WHERE x.feature = m.feature AND x.month = m.month AND x.bin = b.bin) + 0.5)
           / (m.n_rows + 5.0) AS share
    FROM months m, range(10) b(bin)
)
SELECT m.feature, m.month, m.n_rows,
       SUM((s.share - p.share) * ln(s.share / p.share)) AS psi,
       SUM((s.share - p.share) * ln(s.share / p.share)) > 0.2 AS drifted
FROM months m
JOIN shares s ON s.feature = m.feature AND s.month = m.month
JOIN shares p ON p.feature = m.feature AND p.month = m.earlier AND p.bin = s.bin
GROUP BY m.feature, m.month, m.n_rows
