-- include: _star
WITH kpi AS (
    SELECT company_name, payment_year, CAST(sum(payment_usd) AS DECIMAL(24,2)) AS total_payments,
           CAST(count(*) AS BIGINT) AS payment_records,
           CAST(count(DISTINCT surgeon_key) AS BIGINT) AS unique_surgeons
    FROM star_ns GROUP BY company_name, payment_year),
joined AS (
    SELECT k.*, p.total_payments AS prior_year_payments,
           sum(k.total_payments) OVER (PARTITION BY k.payment_year) AS market
    FROM kpi k LEFT JOIN kpi p ON p.company_name = k.company_name AND p.payment_year = k.payment_year - 1)
SELECT company_name, payment_year, total_payments, payment_records, unique_surgeons, prior_year_payments,
       CAST(total_payments - prior_year_payments AS DECIMAL(25,2)) AS yoy_growth_usd,
       CASE WHEN prior_year_payments > 0 THEN sign(CAST(total_payments * 100 AS HUGEINT) - CAST(prior_year_payments * 100 AS HUGEINT)) * ((abs(CAST(total_payments * 100 AS HUGEINT) - CAST(prior_year_payments * 100 AS HUGEINT)) * 2000 + CAST(prior_year_payments * 100 AS HUGEINT)) // (2 * CAST(prior_year_payments * 100 AS HUGEINT))) / 10.0 END::DOUBLE AS yoy_growth_pct,
       CAST(total_payments AS DOUBLE) * 100 / CAST(market AS DOUBLE) AS market_share_pct
FROM joined
