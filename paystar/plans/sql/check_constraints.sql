-- include: _star
WITH fact AS (
    SELECT CAST(row_number() OVER (ORDER BY record_id, surgeon_key, company_key, geo_key, date_key, payment_usd, payment_type, payment_year, payment_month, payment_quarter, device_name) AS BIGINT) AS payment_key, * FROM star_ns)
SELECT 'dim_company' AS table_name, 'primary_key' AS rule, 'company_key' AS column, CAST(coalesce((SELECT sum(n) FROM (SELECT company_key, count(*) AS n FROM dim_company GROUP BY company_key) WHERE company_key IS NULL OR n > 1), 0) AS BIGINT) AS violations
UNION ALL
SELECT 'dim_surgeon' AS table_name, 'primary_key' AS rule, 'surgeon_key' AS column, CAST(coalesce((SELECT sum(n) FROM (SELECT surgeon_key, count(*) AS n FROM dim_surgeon GROUP BY surgeon_key) WHERE surgeon_key IS NULL OR n > 1), 0) AS BIGINT) AS violations
UNION ALL
SELECT 'dim_geography' AS table_name, 'primary_key' AS rule, 'geo_key' AS column, CAST(coalesce((SELECT sum(n) FROM (SELECT geo_key, count(*) AS n FROM dim_geography GROUP BY geo_key) WHERE geo_key IS NULL OR n > 1), 0) AS BIGINT) AS violations
UNION ALL
SELECT 'dim_date' AS table_name, 'primary_key' AS rule, 'date_key' AS column, CAST(coalesce((SELECT sum(n) FROM (SELECT date_key, count(*) AS n FROM dim_date GROUP BY date_key) WHERE date_key IS NULL OR n > 1), 0) AS BIGINT) AS violations
UNION ALL
SELECT 'fact_payments' AS table_name, 'primary_key' AS rule, 'payment_key' AS column, CAST(coalesce((SELECT sum(n) FROM (SELECT payment_key, count(*) AS n FROM fact GROUP BY payment_key) WHERE payment_key IS NULL OR n > 1), 0) AS BIGINT) AS violations
UNION ALL
SELECT 'fact_payments', 'foreign_key', 'company_key', CAST((SELECT count(*) FROM fact f WHERE f.company_key IS NULL OR NOT EXISTS (SELECT 1 FROM dim_company x WHERE x.company_key = f.company_key)) AS BIGINT)
UNION ALL
SELECT 'fact_payments', 'foreign_key', 'surgeon_key', CAST((SELECT count(*) FROM fact f WHERE f.surgeon_key IS NULL OR NOT EXISTS (SELECT 1 FROM dim_surgeon x WHERE x.surgeon_key = f.surgeon_key)) AS BIGINT)
UNION ALL
SELECT 'fact_payments', 'foreign_key', 'geo_key', CAST((SELECT count(*) FROM fact f WHERE f.geo_key IS NULL OR NOT EXISTS (SELECT 1 FROM dim_geography x WHERE x.geo_key = f.geo_key)) AS BIGINT)
UNION ALL
SELECT 'fact_payments', 'foreign_key', 'date_key', CAST((SELECT count(*) FROM fact f WHERE f.date_key IS NULL OR NOT EXISTS (SELECT 1 FROM dim_date x WHERE x.date_key = f.date_key)) AS BIGINT)
UNION ALL
SELECT 'dim_company', 'not_null', 'company_name', CAST((SELECT count(*) FROM dim_company WHERE company_name IS NULL) AS BIGINT)
UNION ALL
SELECT 'dim_geography', 'not_null', 'state', CAST((SELECT count(*) FROM dim_geography WHERE state IS NULL) AS BIGINT)
UNION ALL
SELECT 'dim_date', 'not_null', 'full_date', CAST((SELECT count(*) FROM dim_date WHERE full_date IS NULL) AS BIGINT)
UNION ALL
SELECT 'fact_payments', 'not_null', 'company_key', CAST((SELECT count(*) FROM fact WHERE company_key IS NULL) AS BIGINT)
UNION ALL
SELECT 'fact_payments', 'not_null', 'surgeon_key', CAST((SELECT count(*) FROM fact WHERE surgeon_key IS NULL) AS BIGINT)
UNION ALL
SELECT 'fact_payments', 'not_null', 'geo_key', CAST((SELECT count(*) FROM fact WHERE geo_key IS NULL) AS BIGINT)
UNION ALL
SELECT 'fact_payments', 'not_null', 'date_key', CAST((SELECT count(*) FROM fact WHERE date_key IS NULL) AS BIGINT)
UNION ALL
SELECT 'fact_payments', 'not_null', 'payment_usd', CAST((SELECT count(*) FROM fact WHERE payment_usd IS NULL) AS BIGINT)
UNION ALL
SELECT 'dim_company', 'max_length', 'company_name', CAST((SELECT count(*) FROM dim_company WHERE length(company_name) > 100) AS BIGINT)
UNION ALL
SELECT 'dim_company', 'max_length', 'company_tier', CAST((SELECT count(*) FROM dim_company WHERE length(company_tier) > 30) AS BIGINT)
UNION ALL
SELECT 'dim_surgeon', 'max_length', 'surgeon_name', CAST((SELECT count(*) FROM dim_surgeon WHERE length(surgeon_name) > 200) AS BIGINT)
UNION ALL
SELECT 'dim_surgeon', 'max_length', 'npi', CAST((SELECT count(*) FROM dim_surgeon WHERE length(npi) > 20) AS BIGINT)
UNION ALL
SELECT 'dim_surgeon', 'max_length', 'specialty', CAST((SELECT count(*) FROM dim_surgeon WHERE length(specialty) > 500) AS BIGINT)
UNION ALL
SELECT 'dim_surgeon', 'max_length', 'city', CAST((SELECT count(*) FROM dim_surgeon WHERE length(city) > 100) AS BIGINT)
UNION ALL
SELECT 'dim_surgeon', 'max_length', 'state', CAST((SELECT count(*) FROM dim_surgeon WHERE length(state) > 2) AS BIGINT)
UNION ALL
SELECT 'dim_surgeon', 'max_length', 'hospital_name', CAST((SELECT count(*) FROM dim_surgeon WHERE length(hospital_name) > 300) AS BIGINT)
UNION ALL
SELECT 'dim_geography', 'max_length', 'state', CAST((SELECT count(*) FROM dim_geography WHERE length(state) > 2) AS BIGINT)
UNION ALL
SELECT 'dim_geography', 'max_length', 'state_name', CAST((SELECT count(*) FROM dim_geography WHERE length(state_name) > 50) AS BIGINT)
UNION ALL
SELECT 'dim_geography', 'max_length', 'region', CAST((SELECT count(*) FROM dim_geography WHERE length(region) > 30) AS BIGINT)
UNION ALL
SELECT 'dim_geography', 'max_length', 'sales_district', CAST((SELECT count(*) FROM dim_geography WHERE length(sales_district) > 50) AS BIGINT)
UNION ALL
SELECT 'dim_date', 'max_length', 'quarter_name', CAST((SELECT count(*) FROM dim_date WHERE length(quarter_name) > 8) AS BIGINT)
UNION ALL
SELECT 'dim_date', 'max_length', 'month_name', CAST((SELECT count(*) FROM dim_date WHERE length(month_name) > 12) AS BIGINT)
UNION ALL
SELECT 'dim_date', 'max_length', 'month_short', CAST((SELECT count(*) FROM dim_date WHERE length(month_short) > 4) AS BIGINT)
UNION ALL
SELECT 'fact_payments', 'max_length', 'payment_type', CAST((SELECT count(*) FROM fact WHERE length(payment_type) > 50) AS BIGINT)
UNION ALL
SELECT 'fact_payments', 'max_length', 'device_name', CAST((SELECT count(*) FROM fact WHERE length(device_name) > 300) AS BIGINT)
UNION ALL
SELECT 'fact_payments', 'max_length', 'record_id', CAST((SELECT count(*) FROM fact WHERE length(record_id) > 50) AS BIGINT)
