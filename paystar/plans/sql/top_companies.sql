-- include: _clean_general
WITH totals AS (
    SELECT company_name, CAST(sum(payment_usd) AS DECIMAL(24,2)) AS total_usd
    FROM ingest_staging GROUP BY company_name)
SELECT CAST(row_number() OVER (ORDER BY total_usd DESC, company_name) AS INTEGER) AS position,
       company_name, total_usd
FROM totals
QUALIFY position <= 5
