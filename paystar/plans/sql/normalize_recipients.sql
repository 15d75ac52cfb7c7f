-- include: _clean_general
SELECT Record_ID, name_clean AS surgeon_name, specialty_clean AS specialty, '' AS npi,
       hospital_clean AS hospital_name, '' AS device_name
FROM gp
UNION ALL
SELECT Record_ID,
       regexp_replace(coalesce(Physician_First_Name, '') || ' ' || coalesce(Physician_Last_Name, ''), '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS surgeon_name,
       regexp_replace(coalesce(Physician_Specialty, 'Unknown'), '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS specialty,
       coalesce(Physician_NPI, '') AS npi,
       regexp_replace(coalesce(Teaching_Hospital_Name, ''), '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS hospital_name,
       regexp_replace(coalesce(Name_of_Associated_Device_or_Medical_Supply, ''), '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS device_name
FROM legacy_general_payments
