SELECT company_name, surgeon_name, npi, specialty, city, state, hospital_name,
       strftime(payment_date, '%Y-%m-%d') AS payment_date, CAST(payment_year AS VARCHAR) AS payment_year,
       CAST(payment_month AS VARCHAR) AS payment_month, CAST(payment_quarter AS VARCHAR) AS payment_quarter,
       CAST(payment_usd AS VARCHAR) AS payment_usd, payment_type, device_name, record_id
FROM staged_payments
