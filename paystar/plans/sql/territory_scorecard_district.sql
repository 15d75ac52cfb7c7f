-- include: _star
WITH totals AS (
    SELECT sales_district, payment_year, CAST(sum(payment_usd) AS DECIMAL(24,2)) AS total_usd
    FROM star_ns WHERE company_name = 'Stryker' GROUP BY sales_district, payment_year),
joined AS (
    SELECT t.*, p.total_usd AS prior_year_usd
    FROM totals t LEFT JOIN totals p ON p.sales_district = t.sales_district AND p.payment_year = t.payment_year - 1)
SELECT sales_district, payment_year, total_usd, prior_year_usd,
       CAST(total_usd - prior_year_usd AS DECIMAL(25,2)) AS yoy_growth_usd,
       CASE WHEN prior_year_usd > 0 THEN sign(CAST(total_usd * 100 AS HUGEINT) - CAST(prior_year_usd * 100 AS HUGEINT)) * ((abs(CAST(total_usd * 100 AS HUGEINT) - CAST(prior_year_usd * 100 AS HUGEINT)) * 2000 + CAST(prior_year_usd * 100 AS HUGEINT)) // (2 * CAST(prior_year_usd * 100 AS HUGEINT))) / 10.0 END::DOUBLE AS yoy_growth_pct
FROM joined
