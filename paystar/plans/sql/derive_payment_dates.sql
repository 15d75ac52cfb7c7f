-- include: _clean_general
SELECT Record_ID, Date_of_Payment AS date_text, pay_date AS payment_date,
       CAST(year(pay_date) AS INTEGER) AS payment_year, CAST(month(pay_date) AS INTEGER) AS payment_month,
       CAST(quarter(pay_date) AS INTEGER) AS payment_quarter
FROM gp
