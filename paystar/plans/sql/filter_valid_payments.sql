-- include: _clean_general
SELECT Record_ID, usd AS payment_usd, pay_date AS payment_date, CAST(year(pay_date) AS INTEGER) AS payment_year,
       state_clean AS state
FROM gp
WHERE usd > 0 AND pay_date IS NOT NULL AND length(state_clean) = 2 AND year(pay_date) BETWEEN 2018 AND 2024
