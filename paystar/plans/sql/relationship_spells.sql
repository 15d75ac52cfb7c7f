-- include: _star
WITH monthly AS (
    SELECT company_name, upper(rtrim(surgeon_name)) AS account, upper(rtrim(state)) AS state,
           CAST(date_trunc('month', full_date) AS DATE) AS m, min(surgeon_name) AS surgeon_name, count(*) AS n, sum(payment_usd) AS usd
    FROM star_full GROUP BY 1, 2, 3, 4),
-- Consecutive months share the month that lies their position before them.
runs AS (
    SELECT *, m - to_months(CAST(row_number() OVER (PARTITION BY company_name, account, state ORDER BY m) AS INTEGER)) AS anchor,
           min(surgeon_name) OVER (PARTITION BY company_name, account, state) AS shown
    FROM monthly)
SELECT company_name, shown AS surgeon_name, state,
       CAST(row_number() OVER (PARTITION BY company_name, account, state ORDER BY min(m)) AS INTEGER) AS spell,
       min(m) AS first_month, max(m) AS last_month, count(*) AS months_paid, CAST(sum(n) AS BIGINT) AS payments,
       CAST(sum(usd) AS DECIMAL(24,2)) AS total_usd
FROM runs GROUP BY company_name, account, shown, state, anchor
