SELECT Record_ID, Program_Year, Change_Type, Date_of_Payment,
       Covered_Recipient_First_Name AS first_name, Covered_Recipient_Last_Name AS last_name,
       Covered_Recipient_Specialty_1 AS specialty, Covered_Recipient_Profile_ID AS recipient_profile_id,
       Covered_Recipient_NPI AS recipient_npi, NULL::VARCHAR AS Physician_Profile_ID, NULL::VARCHAR AS Physician_NPI,
       Applicable_Manufacturer_or_Applicable_GPO_Making_Payment_Name AS payer_name,
       Total_Amount_of_Payment_USDollars AS amount_text
FROM general_payments
UNION ALL
SELECT Record_ID, Program_Year, Change_Type, Date_of_Payment,
       Physician_First_Name, Physician_Last_Name, Physician_Specialty, NULL::VARCHAR, NULL::VARCHAR,
       Physician_Profile_ID, Physician_NPI,
       Applicable_Manufacturer_or_Applicable_GPO_Making_Payment_Name, Total_Amount_of_Payment_USDollars
FROM legacy_general_payments
