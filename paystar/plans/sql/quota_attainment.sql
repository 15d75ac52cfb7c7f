-- include: _star
WITH totals AS (
    SELECT sales_district, payment_year, CAST(sum(payment_usd) AS DECIMAL(24,2)) AS actual_usd
    FROM star_ns WHERE company_name = 'Stryker' GROUP BY sales_district, payment_year),
joined AS (
    SELECT t.*, p.actual_usd AS prior_year_usd,
           CAST(p.actual_usd * CAST(1.08 AS DECIMAL(3,2)) AS DECIMAL(28,4)) AS quota_usd
    FROM totals t LEFT JOIN totals p ON p.sales_district = t.sales_district AND p.payment_year = t.payment_year - 1),
quota AS (
    SELECT *, CAST(actual_usd - quota_usd AS DECIMAL(29,4)) AS gap_to_quota_usd,
           CAST(actual_usd * 10000 AS HUGEINT) AS a_u, CAST(quota_usd * 10000 AS HUGEINT) AS q_u,
           CASE WHEN quota_usd IS NULL THEN NULL
                WHEN actual_usd >= quota_usd * CAST(1.10 AS DECIMAL(3,2)) THEN 'President''s Club'
                WHEN actual_usd >= quota_usd THEN 'At Quota'
                ELSE 'Below Quota' END AS quota_tier
    FROM joined)
SELECT sales_district, payment_year, actual_usd, prior_year_usd, quota_usd, gap_to_quota_usd,
       CASE WHEN q_u > 0 THEN ((a_u * 2000 + q_u) // (2 * q_u)) / 10.0 END::DOUBLE AS attainment_pct, quota_tier
FROM quota
