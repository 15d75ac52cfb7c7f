-- include: _clean_general
WITH kept AS (
    SELECT * FROM gp WHERE Program_Year IN ('2021', '2022', '2023') AND is_maker AND is_specialty),
per_column AS (
    SELECT 'Change_Type' AS "column", count_if(Change_Type IS NULL OR Change_Type IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')) AS missing, count(*) AS kept FROM kept
    UNION ALL
    SELECT 'Covered_Recipient_Type' AS "column", count_if(Covered_Recipient_Type IS NULL OR Covered_Recipient_Type IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')) AS missing, count(*) AS kept FROM kept
    UNION ALL
    SELECT 'Teaching_Hospital_ID' AS "column", count_if(Teaching_Hospital_ID IS NULL OR Teaching_Hospital_ID IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')) AS missing, count(*) AS kept FROM kept
    UNION ALL
    SELECT 'Teaching_Hospital_Name' AS "column", count_if(Teaching_Hospital_Name IS NULL OR Teaching_Hospital_Name IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')) AS missing, count(*) AS kept FROM kept
    UNION ALL
    SELECT 'Covered_Recipient_Profile_ID' AS "column", count_if(Covered_Recipient_Profile_ID IS NULL OR Covered_Recipient_Profile_ID IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')) AS missing, count(*) AS kept FROM kept
    UNION ALL
    SELECT 'Covered_Recipient_NPI' AS "column", count_if(Covered_Recipient_NPI IS NULL OR Covered_Recipient_NPI IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')) AS missing, count(*) AS kept FROM kept
    UNION ALL
    SELECT 'Covered_Recipient_First_Name' AS "column", count_if(Covered_Recipient_First_Name IS NULL OR Covered_Recipient_First_Name IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')) AS missing, count(*) AS kept FROM kept
    UNION ALL
    SELECT 'Covered_Recipient_Middle_Name' AS "column", count_if(Covered_Recipient_Middle_Name IS NULL OR Covered_Recipient_Middle_Name IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')) AS missing, count(*) AS kept FROM kept
    UNION ALL
    SELECT 'Covered_Recipient_Last_Name' AS "column", count_if(Covered_Recipient_Last_Name IS NULL OR Covered_Recipient_Last_Name IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')) AS missing, count(*) AS kept FROM kept
    UNION ALL
    SELECT 'Recipient_Primary_Business_Street_Address_Line1' AS "column", count_if(Recipient_Primary_Business_Street_Address_Line1 IS NULL OR Recipient_Primary_Business_Street_Address_Line1 IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')) AS missing, count(*) AS kept FROM kept
    UNION ALL
    SELECT 'Recipient_City' AS "column", count_if(Recipient_City IS NULL OR Recipient_City IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')) AS missing, count(*) AS kept FROM kept
    UNION ALL
    SELECT 'Recipient_State' AS "column", count_if(Recipient_State IS NULL OR Recipient_State IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')) AS missing, count(*) AS kept FROM kept
    UNION ALL
    SELECT 'Recipient_Zip_Code' AS "column", count_if(Recipient_Zip_Code IS NULL OR Recipient_Zip_Code IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')) AS missing, count(*) AS kept FROM kept
    UNION ALL
    SELECT 'Recipient_Country' AS "column", count_if(Recipient_Country IS NULL OR Recipient_Country IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')) AS missing, count(*) AS kept FROM kept
    UNION ALL
    SELECT 'Covered_Recipient_Primary_Type_1' AS "column", count_if(Covered_Recipient_Primary_Type_1 IS NULL OR Covered_Recipient_Primary_Type_1 IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')) AS missing, count(*) AS kept FROM kept
    UNION ALL
    SELECT 'Covered_Recipient_Specialty_1' AS "column", count_if(Covered_Recipient_Specialty_1 IS NULL OR Covered_Recipient_Specialty_1 IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')) AS missing, count(*) AS kept FROM kept
    UNION ALL
    SELECT 'Applicable_Manufacturer_or_Applicable_GPO_Making_Payment_ID' AS "column", count_if(Applicable_Manufacturer_or_Applicable_GPO_Making_Payment_ID IS NULL OR Applicable_Manufacturer_or_Applicable_GPO_Making_Payment_ID IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')) AS missing, count(*) AS kept FROM kept
    UNION ALL
    SELECT 'Applicable_Manufacturer_or_Applicable_GPO_Making_Payment_Name' AS "column", count_if(Applicable_Manufacturer_or_Applicable_GPO_Making_Payment_Name IS NULL OR Applicable_Manufacturer_or_Applicable_GPO_Making_Payment_Name IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')) AS missing, count(*) AS kept FROM kept
    UNION ALL
    SELECT 'Total_Amount_of_Payment_USDollars' AS "column", count_if(Total_Amount_of_Payment_USDollars IS NULL OR Total_Amount_of_Payment_USDollars IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')) AS missing, count(*) AS kept FROM kept
    UNION ALL
    SELECT 'Date_of_Payment' AS "column", count_if(Date_of_Payment IS NULL OR Date_of_Payment IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')) AS missing, count(*) AS kept FROM kept
    UNION ALL
    SELECT 'Number_of_Payments_Included_in_Total_Amount' AS "column", count_if(Number_of_Payments_Included_in_Total_Amount IS NULL OR Number_of_Payments_Included_in_Total_Amount IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')) AS missing, count(*) AS kept FROM kept
    UNION ALL
    SELECT 'Form_of_Payment_or_Transfer_of_Value' AS "column", count_if(Form_of_Payment_or_Transfer_of_Value IS NULL OR Form_of_Payment_or_Transfer_of_Value IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')) AS missing, count(*) AS kept FROM kept
    UNION ALL
    SELECT 'Nature_of_Payment_or_Transfer_of_Value' AS "column", count_if(Nature_of_Payment_or_Transfer_of_Value IS NULL OR Nature_of_Payment_or_Transfer_of_Value IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')) AS missing, count(*) AS kept FROM kept
    UNION ALL
    SELECT 'Contextual_Information' AS "column", count_if(Contextual_Information IS NULL OR Contextual_Information IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')) AS missing, count(*) AS kept FROM kept
    UNION ALL
    SELECT 'Name_of_Drug_or_Biological_or_Device_or_Medical_Supply_1' AS "column", count_if(Name_of_Drug_or_Biological_or_Device_or_Medical_Supply_1 IS NULL OR Name_of_Drug_or_Biological_or_Device_or_Medical_Supply_1 IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')) AS missing, count(*) AS kept FROM kept
    UNION ALL
    SELECT 'Record_ID' AS "column", count_if(Record_ID IS NULL OR Record_ID IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')) AS missing, count(*) AS kept FROM kept
    UNION ALL
    SELECT 'Program_Year' AS "column", count_if(Program_Year IS NULL OR Program_Year IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')) AS missing, count(*) AS kept FROM kept
    UNION ALL
    SELECT 'Payment_Publication_Date' AS "column", count_if(Payment_Publication_Date IS NULL OR Payment_Publication_Date IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '#N/A', '#N/A N/A', '#NA', '<NA>', '1.#IND', '1.#QNAN', '-1.#IND', '-1.#QNAN')) AS missing, count(*) AS kept FROM kept)
SELECT "column", CASE WHEN kept > 0 THEN missing * 100.0 / kept END::DOUBLE AS null_pct
FROM per_column
