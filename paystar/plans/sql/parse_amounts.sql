-- include: _clean_general
SELECT Record_ID, Total_Amount_of_Payment_USDollars AS amount_text, usd AS payment_usd
FROM gp
