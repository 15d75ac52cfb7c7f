-- include: _star
WITH t AS (
    SELECT company_name, payment_year, surgeon_key, min(surgeon_name) AS surgeon_name,
           CAST(sum(payment_usd) AS DECIMAL(24,2)) AS total_usd
    FROM star_ns GROUP BY company_name, payment_year, surgeon_key)
SELECT *, CAST(rank() OVER (PARTITION BY company_name, payment_year ORDER BY total_usd DESC) AS INTEGER)
          AS surgeon_rank
FROM t
