-- include: _clean_general
SELECT Record_ID, Program_Year, Change_Type,
       Applicable_Manufacturer_or_Applicable_GPO_Making_Payment_Name AS payer_name,
       Total_Amount_of_Payment_USDollars AS amount_text
FROM gp
WHERE is_maker
