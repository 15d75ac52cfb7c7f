-- include: _clean_general
-- include: _clean_legacy
-- include: _publications
WITH people AS (SELECT * FROM merged WHERE profile_id <> ''),
latest AS (
    SELECT profile_id, surgeon_name, specialty, city, state FROM people
    QUALIFY row_number() OVER (PARTITION BY profile_id
                               ORDER BY payment_date DESC, surgeon_name, specialty, city, state) = 1)
SELECT profile_id, any_value(l.surgeon_name) AS surgeon_name, any_value(l.specialty) AS specialty,
       any_value(l.city) AS city, any_value(l.state) AS state,
       count(DISTINCT p.surgeon_name) AS name_spellings, count(DISTINCT (p.city, p.state)) AS places,
       count(DISTINCT company_name) AS companies, count(*) AS payments,
       CAST(sum(payment_usd) AS DECIMAL(24,2)) AS total_usd,
       CAST(coalesce(sum(payment_usd) FILTER (company_name = 'Stryker'), 0) AS DECIMAL(24,2)) AS focal_usd,
       min(payment_date) AS first_payment_date, max(payment_date) AS last_payment_date
FROM people p JOIN latest l USING (profile_id)
GROUP BY profile_id
