-- include: _star
WITH pairs AS (
    SELECT k1, k5, min(surgeon_name) AS surgeon_name, min(state) AS state, count(*) AS surgeon_rows
    FROM dim_surgeon_k GROUP BY k1, k5 HAVING count(*) >= 2),
pays AS (
    SELECT upper(rtrim(surgeon_name)) AS k1, upper(rtrim(state)) AS k5, count(*) AS payments
    FROM staged_payments
    WHERE payment_usd > 0 AND company_name IN (SELECT company_name FROM dim_company)
    GROUP BY 1, 2)
SELECT p.surgeon_name, p.state, CAST(p.surgeon_rows AS BIGINT) AS surgeon_rows,
       CAST(coalesce(y.payments, 0) AS BIGINT) AS payments,
       CAST(coalesce(y.payments, 0) * (p.surgeon_rows - 1) AS BIGINT) AS excess_fact_rows
FROM pairs p LEFT JOIN pays y ON p.k1 = y.k1 AND p.k5 = y.k5
