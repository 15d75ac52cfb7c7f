WITH exports AS (
    SELECT Record_ID, Change_Type, Total_Amount_of_Payment_USDollars, Payment_Publication_Date FROM general_payments
    UNION ALL
    SELECT Record_ID, Change_Type, Total_Amount_of_Payment_USDollars, Payment_Publication_Date FROM legacy_general_payments),
parsed AS (
    SELECT Record_ID AS record_id, Change_Type,
           CASE WHEN regexp_full_match(a, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(a AS DECIMAL(14,2)) END AS usd,
           CASE WHEN regexp_full_match(Payment_Publication_Date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN CAST(try_strptime(Payment_Publication_Date, '%m/%d/%Y') AS DATE) END AS published
    FROM (SELECT *, regexp_replace(replace(replace(Total_Amount_of_Payment_USDollars, ',', ''), '$', ''),
                                   '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS a
          FROM exports)),
latest AS (
    SELECT record_id, Change_Type AS latest_change_type, usd AS latest_usd
    FROM parsed
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY published DESC NULLS LAST,
                                                              Change_Type DESC NULLS LAST, usd DESC NULLS LAST) = 1),
grouped AS (
    SELECT record_id, CAST(count(*) AS BIGINT) AS versions, CAST(count(DISTINCT usd) AS BIGINT) AS distinct_amounts,
           min(published) AS first_published, max(published) AS last_published
    FROM parsed GROUP BY record_id HAVING count(*) > 1)
SELECT g.record_id, g.versions, g.distinct_amounts, g.first_published, g.last_published,
       l.latest_change_type, l.latest_usd
FROM grouped g JOIN latest l ON l.record_id = g.record_id
