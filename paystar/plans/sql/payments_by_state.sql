-- include: _star
SELECT state, CAST(sum(payment_usd) AS DECIMAL(24,2)) AS total_usd, CAST(count(*) AS BIGINT) AS records
FROM star_ns
WHERE company_name = 'Stryker'
GROUP BY state
