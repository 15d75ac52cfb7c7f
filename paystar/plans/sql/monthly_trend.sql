-- include: _star
-- include: _monthly
WITH framed AS (
    SELECT *,
           sum(CAST(monthly_total * 100 AS HUGEINT)) OVER w12 AS sum12_cents,
           count(*) OVER w12 AS n12,
           CAST(lag(monthly_total, 1) OVER w AS DECIMAL(24,2)) AS prior_month,
           CAST(lag(monthly_total, 12) OVER w AS DECIMAL(24,2)) AS prior_year
    FROM monthly
    WINDOW w AS (PARTITION BY company_name ORDER BY month_start),
           w12 AS (PARTITION BY company_name ORDER BY month_start ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)),
growth AS (
    SELECT *,
           CAST(monthly_total * 100 AS HUGEINT) AS cur_c, CAST(prior_month * 100 AS HUGEINT) AS pm_c,
           CAST(prior_year * 100 AS HUGEINT) AS py_c
    FROM framed)
SELECT year, month, month_name, month_short, quarter_name, month_start, company_name, is_focal, monthly_total,
       CAST(CAST((sum12_cents * 20000 + n12) // (2 * n12) AS DECIMAL(38,0)) * 0.000001 AS DECIMAL(28,6))
           AS rolling_12mo_avg,
       active_surgeons,
       CASE WHEN pm_c > 0 THEN sign(cur_c - pm_c) * ((abs(cur_c - pm_c) * 2000 + pm_c) // (2 * pm_c)) / 10.0 END::DOUBLE
           AS mom_growth_pct,
       CASE WHEN py_c > 0 THEN sign(cur_c - py_c) * ((abs(cur_c - py_c) * 2000 + py_c) // (2 * py_c)) / 10.0 END::DOUBLE
           AS yoy_growth_pct
FROM growth
ORDER BY company_name, month_start
