-- include: _star
WITH t AS (
    SELECT payment_year, company_name, CAST(sum(payment_usd) AS DECIMAL(24,2)) AS total_usd
    FROM star_ns GROUP BY payment_year, company_name)
SELECT payment_year, company_name, total_usd,
       CAST(sum(total_usd) OVER (PARTITION BY payment_year) AS DECIMAL(24,2)) AS market_total_usd,
       CAST(total_usd AS DOUBLE) * 100 / CAST(sum(total_usd) OVER (PARTITION BY payment_year) AS DOUBLE) AS share_pct
FROM t
