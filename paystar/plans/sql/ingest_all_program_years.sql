-- include: _clean_general
-- include: _clean_legacy
SELECT * FROM lg_ingest
UNION ALL
SELECT company_name, surgeon_name, npi, specialty, city, state, hospital_name, payment_date, payment_year,
       payment_month, payment_quarter, payment_usd, payment_type, device_name, record_id
FROM gp_staging
WHERE is_kept AND is_valid
