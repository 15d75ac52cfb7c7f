-- include: _clean_general
-- include: _clean_legacy
-- include: _publications
WITH people AS (SELECT * FROM merged WHERE profile_id <> ''),
days AS (
    SELECT profile_id, payment_date, specialty, city, state FROM people
    QUALIFY row_number() OVER (PARTITION BY profile_id, payment_date ORDER BY specialty, city, state) = 1),
marked AS (
    SELECT *, (specialty, city, state) IS DISTINCT FROM lag((specialty, city, state)) OVER by_day AS starts
    FROM days WINDOW by_day AS (PARTITION BY profile_id ORDER BY payment_date)),
periods AS (
    SELECT profile_id, payment_date AS valid_from, specialty, city, state,
           lead(payment_date) OVER (PARTITION BY profile_id ORDER BY payment_date) - INTERVAL 1 DAY AS valid_to
    FROM marked WHERE starts)
SELECT profile_id, valid_from, CAST(valid_to AS DATE) AS valid_to, any_value(t.specialty) AS specialty,
       any_value(t.city) AS city, any_value(t.state) AS state, count(*) AS payments,
       CAST(sum(payment_usd) AS DECIMAL(24,2)) AS total_usd
FROM periods t JOIN people p USING (profile_id)
WHERE p.payment_date >= valid_from AND (valid_to IS NULL OR p.payment_date <= valid_to)
GROUP BY profile_id, valid_from, valid_to
