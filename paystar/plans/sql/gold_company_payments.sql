-- include: _star
WITH keyed AS (
    SELECT CAST(row_number() OVER (ORDER BY record_id, surgeon_key, company_key, geo_key, date_key, payment_usd, payment_type, payment_year, payment_month, payment_quarter, device_name) AS BIGINT) AS payment_key, *
    FROM star_ns)
SELECT payment_key, record_id, full_date, payment_year, payment_quarter,
       payment_year || '-Q' || payment_quarter AS year_quarter, payment_usd, payment_type, device_name,
       surgeon_name, specialty, city, state, hospital_name, region, sales_district, company_name
FROM keyed
WHERE company_name = 'Stryker'
