-- include: _star
WITH g AS (
    SELECT company_name, payment_year, payment_type, CAST(sum(payment_usd) AS DECIMAL(24,2)) AS total_usd,
           CAST(count(*) AS BIGINT) AS records
    FROM star_ns GROUP BY company_name, payment_year, payment_type)
SELECT *, CAST(total_usd AS DOUBLE) * 100
          / CAST(sum(total_usd) OVER (PARTITION BY company_name, payment_year) AS DOUBLE) AS pct_of_group
FROM g
