-- include: _star
WITH first_seen AS (
    SELECT d.surgeon_key AS row_key, min(f.payment_year) AS batch
    FROM dim_surgeon_k d JOIN staged_payments f
      ON upper(rtrim(f.surgeon_name)) = k1 AND upper(rtrim(f.npi)) = k2 AND upper(rtrim(f.specialty)) = k3
     AND upper(rtrim(f.city)) = k4 AND upper(rtrim(f.state)) = k5 AND upper(rtrim(f.hospital_name)) = k6
    GROUP BY ALL),
numbered AS (SELECT row_key, CAST(row_number() OVER (ORDER BY batch, row_key) AS INTEGER) AS surgeon_key FROM first_seen)
SELECT CAST(row_number() OVER (ORDER BY payment_year, record_id, n.surgeon_key, company_key, geo_key, date_key, payment_usd,
                                        payment_type, payment_month, payment_quarter, device_name) AS BIGINT) AS payment_key,
       company_key, n.surgeon_key, geo_key, date_key, payment_usd, payment_type, payment_year, payment_month,
       payment_quarter, device_name, record_id
FROM star_full s JOIN numbered n ON s.surgeon_key = n.row_key
