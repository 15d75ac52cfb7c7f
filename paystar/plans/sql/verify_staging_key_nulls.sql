SELECT CAST(count_if(company_name IS NULL) AS BIGINT) AS null_company,
       CAST(count_if(payment_usd IS NULL) AS BIGINT) AS null_amount,
       CAST(count_if(state IS NULL) AS BIGINT) AS null_state,
       CAST(count_if(payment_date IS NULL) AS BIGINT) AS null_date
FROM staged_payments
