-- include: _star
WITH focal AS (SELECT * FROM star_ns WHERE is_focal),
totals AS (
    SELECT 'state' AS level, region, sales_district, state, payment_year, sum(payment_usd) AS usd, count(*) AS n,
           count(DISTINCT surgeon_key) AS surgeons FROM focal GROUP BY ALL
    UNION ALL SELECT 'district', NULL, sales_district, NULL, payment_year, sum(payment_usd), count(*),
           count(DISTINCT surgeon_key) FROM focal GROUP BY ALL
    UNION ALL SELECT 'region', region, NULL, NULL, payment_year, sum(payment_usd), count(*),
           count(DISTINCT surgeon_key) FROM focal GROUP BY ALL
    UNION ALL SELECT 'company', NULL, NULL, NULL, payment_year, sum(payment_usd), count(*),
           count(DISTINCT surgeon_key) FROM focal GROUP BY ALL)
SELECT t.level, t.region, t.sales_district, t.state, t.payment_year, CAST(t.usd AS DECIMAL(24,2)) AS total_usd,
       t.n AS payment_records, t.surgeons AS unique_surgeons, CAST(p.usd AS DECIMAL(24,2)) AS prior_year_usd,
       -- Growth in tenths of a percent, halves away from zero, counted in whole cents.
       CASE WHEN p.usd > 0 THEN CAST(sign(t.usd - p.usd) * ((abs(CAST((t.usd - p.usd) * 100 AS HUGEINT)) * 2000 + CAST(p.usd * 100 AS HUGEINT))
                                                       // (2 * CAST(p.usd * 100 AS HUGEINT))) / 10.0 AS DOUBLE) END AS yoy_growth_pct
FROM totals t LEFT JOIN totals p
  ON p.level = t.level AND p.region IS NOT DISTINCT FROM t.region AND p.sales_district IS NOT DISTINCT FROM t.sales_district
 AND p.state IS NOT DISTINCT FROM t.state AND p.payment_year = t.payment_year - 1
