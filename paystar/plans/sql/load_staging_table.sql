SELECT CAST(count(*) AS BIGINT) AS rows_loaded FROM staged_payments
