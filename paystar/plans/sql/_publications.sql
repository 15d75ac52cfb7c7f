versions AS (
    SELECT *, CASE WHEN regexp_full_match(publication_text, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                   THEN CAST(try_strptime(publication_text, '%m/%d/%Y') AS DATE) END AS published_date,
           regexp_replace(coalesce(profile_text, ''), '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS profile_id
    FROM (SELECT * FROM gp_staging UNION ALL BY NAME SELECT * FROM lg_staging)),
held AS (
    SELECT * FROM versions
    QUALIFY rank() OVER (PARTITION BY record_id ORDER BY published_date DESC NULLS LAST) = 1),
merged AS (
    SELECT DISTINCT company_name, surgeon_name, npi, specialty, city, state, hospital_name, payment_date, payment_year,
           payment_month, payment_quarter, payment_usd, payment_type, device_name, record_id, published_date, profile_id
    FROM held WHERE is_kept AND is_valid)
