-- include: _clean_general
SELECT Record_ID, Applicable_Manufacturer_or_Applicable_GPO_Making_Payment_Name AS payer_name,
       company_label AS company_name
FROM gp
