SELECT company_name, CAST(count(*) AS BIGINT) AS records, CAST(sum(payment_usd) AS DECIMAL(24,2)) AS total_usd,
       min(payment_year) AS earliest_year, max(payment_year) AS latest_year
FROM staged_payments
GROUP BY company_name
