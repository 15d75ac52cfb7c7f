-- include: _star
SELECT CAST(row_number() OVER (ORDER BY record_id, surgeon_key, company_key, geo_key, date_key, payment_usd, payment_type, payment_year, payment_month, payment_quarter, device_name) AS BIGINT) AS payment_key,
       company_key, surgeon_key, geo_key, date_key, payment_usd, payment_type, payment_year, payment_month,
       payment_quarter, device_name, record_id
FROM star_ns
