SELECT Record_ID, Program_Year, Covered_Recipient_Specialty_1 AS specialty
FROM general_payments
WHERE regexp_matches(Covered_Recipient_Specialty_1, 'Orthopaedic|Orthopedic|Hand|Spine|Physical Medicine')
UNION ALL
SELECT Record_ID, Program_Year, Physician_Specialty AS specialty
FROM legacy_general_payments
WHERE regexp_matches(Physician_Specialty, 'Orthopaedic|Orthopedic|Hand|Spine|Physical Medicine')
