-- include: _star
SELECT CAST(row_number() OVER (ORDER BY record_id, surgeon_key, company_key, geo_key, date_key, payment_usd, payment_type, payment_year, payment_month, payment_quarter, device_name) AS BIGINT) AS payment_key,
       record_id, payment_usd, payment_type, payment_year, payment_month, payment_quarter, device_name,
       full_date, company_name, is_focal, surgeon_key, surgeon_name, specialty, city, state, hospital_name,
       region, sales_district
FROM star_ns
