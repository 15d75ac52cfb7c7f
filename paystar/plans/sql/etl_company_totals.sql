-- include: _star
SELECT company_name, CAST(count(*) AS BIGINT) AS records, CAST(sum(payment_usd) AS DECIMAL(24,2)) AS total_usd,
       CAST(count(DISTINCT surgeon_key) AS BIGINT) AS unique_surgeons
FROM star_ns
GROUP BY company_name
