-- include: _star
SELECT company_name, payment_year, CAST(sum(payment_usd) AS DECIMAL(24,2)) AS total_payments,
       CAST(count(*) AS BIGINT) AS payment_records, CAST(count(DISTINCT surgeon_key) AS BIGINT) AS unique_surgeons
FROM star_ns
GROUP BY company_name, payment_year
