-- include: _star
SELECT 'dim_company' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM dim_company
UNION ALL SELECT 'dim_geography', count(*) FROM dim_geography
UNION ALL SELECT 'dim_date', count(*) FROM dim_date
UNION ALL SELECT 'staging', count(*) FROM staged_payments
UNION ALL SELECT 'fact_payments', count(*) FROM star_ns
UNION ALL SELECT 'dim_surgeon', count(*) FROM dim_surgeon
