-- include: _star
WITH m AS (
    SELECT company_name, payment_year, payment_month, CAST(sum(payment_usd) AS DECIMAL(24,2)) AS monthly_total
    FROM star_ns GROUP BY company_name, payment_year, payment_month)
SELECT *, CAST(sum(monthly_total) OVER (PARTITION BY company_name, payment_year ORDER BY payment_month
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(24,2))
          AS ytd_total
FROM m
