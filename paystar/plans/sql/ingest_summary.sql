-- include: _clean_general
SELECT CAST(count(*) AS BIGINT) AS total_rows,
       CAST(count(DISTINCT company_name) AS BIGINT) AS companies,
       CAST(count(DISTINCT surgeon_name) AS BIGINT) AS unique_surgeons,
       CAST(count(DISTINCT state) AS BIGINT) AS states,
       min(payment_date) AS first_date, max(payment_date) AS last_date,
       CAST(round_even(sum(payment_usd), 0) AS DECIMAL(24,0)) AS total_usd
FROM ingest_staging
