-- include: _star
WITH m AS (
    SELECT company_name, payment_year, payment_month, CAST(sum(payment_usd) AS DECIMAL(24,2)) AS monthly_total,
           payment_year * 12 + payment_month AS month_index
    FROM star_ns GROUP BY company_name, payment_year, payment_month),
framed AS (
    SELECT *,
           sum(CAST(monthly_total * 100 AS HUGEINT)) OVER w AS sum_c, count(*) OVER w AS n
    FROM m
    WINDOW w AS (PARTITION BY company_name ORDER BY month_index RANGE BETWEEN 11 PRECEDING AND CURRENT ROW))
SELECT company_name, payment_year, payment_month, monthly_total,
       CAST(CAST((sum_c * 20000 + n) // (2 * n) AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(28,6)) AS rolling_avg
FROM framed
