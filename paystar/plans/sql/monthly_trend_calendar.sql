-- include: _star
-- include: _monthly
WITH framed AS (
    SELECT *,
           sum(CAST(monthly_total * 100 AS HUGEINT)) OVER (PARTITION BY company_name ORDER BY month_index
               RANGE BETWEEN 11 PRECEDING AND CURRENT ROW) AS sum12_cents,
           count(*) OVER (PARTITION BY company_name ORDER BY month_index
               RANGE BETWEEN 11 PRECEDING AND CURRENT ROW) AS n12
    FROM monthly),
growth AS (
    SELECT f.*, CAST(f.monthly_total * 100 AS HUGEINT) AS cur_c,
           CAST(pm.monthly_total * 100 AS HUGEINT) AS pm_c, CAST(py.monthly_total * 100 AS HUGEINT) AS py_c
    FROM framed f
    LEFT JOIN monthly pm ON pm.company_name = f.company_name AND pm.month_index = f.month_index - 1
    LEFT JOIN monthly py ON py.company_name = f.company_name AND py.month_index = f.month_index - 12)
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
