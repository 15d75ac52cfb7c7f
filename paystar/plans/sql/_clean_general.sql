gp_raw AS (
    SELECT *,
        regexp_replace(upper(coalesce(Applicable_Manufacturer_or_Applicable_GPO_Making_Payment_Name, '')),
                       '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS p_upper,
        regexp_replace(replace(replace(Total_Amount_of_Payment_USDollars, ',', ''), '$', ''),
                       '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS amount_clean,
        CASE WHEN regexp_full_match(Date_of_Payment, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
             THEN CAST(try_strptime(Date_of_Payment, '%m/%d/%Y') AS DATE) END AS pay_date,
        lower(coalesce(Nature_of_Payment_or_Transfer_of_Value, 'none')) AS nature_lower
    FROM general_payments
),
gp AS (
    SELECT *,
        regexp_matches(p_upper, 'STRYKER|HOWMEDICA|OSTEONICS|ZIMMER|BIOMET|DEPUY|SYNTHES|SMITH.*NEPHEW|SMITH AND NEPHEW|ARTHREX|WRIGHT MEDICAL|EXACTECH|CONFORMIS|MEDACTA') AS is_maker,
        coalesce(regexp_matches(Covered_Recipient_Specialty_1, 'Orthopaedic|Orthopedic|Hand|Spine|Physical Medicine'), false) AS is_specialty,
        CASE WHEN contains(p_upper, 'STRYKER') OR contains(p_upper, 'HOWMEDICA') OR contains(p_upper, 'OSTEONICS') THEN 'Stryker'
             WHEN contains(p_upper, 'ZIMMER') OR contains(p_upper, 'BIOMET') THEN 'Zimmer Biomet'
             WHEN contains(p_upper, 'DEPUY') OR contains(p_upper, 'SYNTHES') OR contains(p_upper, 'JOHNSON') THEN 'J&J MedTech'
             WHEN contains(p_upper, 'SMITH') AND contains(p_upper, 'NEPHEW') THEN 'Smith+Nephew'
             WHEN contains(p_upper, 'ARTHREX') THEN 'Arthrex'
             WHEN contains(p_upper, 'WRIGHT') THEN 'Wright Medical'
             ELSE 'Other Ortho' END AS company_label,
        CASE WHEN contains(nature_lower, 'royalt') THEN 'Royalty'
             WHEN contains(nature_lower, 'consult') THEN 'Consulting'
             WHEN contains(nature_lower, 'speaker') OR contains(nature_lower, 'educ') THEN 'Speaking / Education'
             WHEN contains(nature_lower, 'research') THEN 'Research'
             WHEN contains(nature_lower, 'food') OR contains(nature_lower, 'beverage') THEN 'Meals & Events'
             WHEN contains(nature_lower, 'travel') THEN 'Travel'
             ELSE 'Other' END AS type_label,
        CASE WHEN regexp_full_match(amount_clean, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
             THEN TRY_CAST(amount_clean AS DECIMAL(14,2)) END AS usd,
        regexp_replace(upper(coalesce(Recipient_State, '')), '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS state_clean,
        regexp_replace(array_to_string(list_transform(
            regexp_extract_all(coalesce(Recipient_City, ''), '(\p{L}+|[^\p{L}]+)'),
            lambda x: CASE WHEN regexp_matches(x, '^\p{L}') THEN upper(x[1]) || lower(x[2:]) ELSE x END), ''),
            '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS city_clean,
        regexp_replace(coalesce(Covered_Recipient_First_Name, '') || ' ' || coalesce(Covered_Recipient_Last_Name, ''),
                       '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS name_clean,
        regexp_replace(coalesce(Covered_Recipient_Specialty_1, 'Unknown'),
                       '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS specialty_clean,
        regexp_replace(coalesce(Teaching_Hospital_Name, ''),
                       '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS hospital_clean
    FROM gp_raw
),
gp_staging AS (
    SELECT company_label AS company_name, name_clean AS surgeon_name, '' AS npi, specialty_clean AS specialty,
           city_clean AS city, state_clean AS state, hospital_clean AS hospital_name, pay_date AS payment_date,
           CAST(year(pay_date) AS INTEGER) AS payment_year, CAST(month(pay_date) AS INTEGER) AS payment_month,
           CAST(quarter(pay_date) AS INTEGER) AS payment_quarter, usd AS payment_usd, type_label AS payment_type,
           '' AS device_name, Record_ID AS record_id, Program_Year AS program_year,
           Payment_Publication_Date AS publication_text, Covered_Recipient_Profile_ID AS profile_text,
           is_maker AND is_specialty AS is_kept,
           coalesce(usd > 0 AND pay_date IS NOT NULL AND length(state_clean) = 2
                    AND year(pay_date) BETWEEN 2018 AND 2024, false) AS is_valid
    FROM gp
),
ingest_staging AS (
    SELECT company_name, surgeon_name, npi, specialty, city, state, hospital_name, payment_date, payment_year,
           payment_month, payment_quarter, payment_usd, payment_type, device_name, record_id
    FROM gp_staging
    WHERE program_year IN ('2021', '2022', '2023') AND is_kept AND is_valid
)
