-- include: _star
-- include: _monthly
WITH rivals AS (SELECT DISTINCT company_name FROM monthly WHERE NOT is_focal),
months AS (
    SELECT r.company_name, m.month_start FROM rivals r JOIN monthly m ON m.is_focal OR m.company_name = r.company_name
    GROUP BY ALL),
gaps AS (
    SELECT g.company_name, g.month_start, coalesce(f.monthly_total, 0) AS focal_total,
           coalesce(c.monthly_total, 0) AS competitor_total,
           coalesce(f.monthly_total, 0) - coalesce(c.monthly_total, 0) AS gap_usd
    FROM months g
    LEFT JOIN monthly f ON f.is_focal AND f.month_start = g.month_start
    LEFT JOIN monthly c ON c.company_name = g.company_name AND c.month_start = g.month_start)
SELECT g.*, p.gap_usd AS prior_year_gap_usd,
       CASE WHEN abs(g.gap_usd) > abs(p.gap_usd) THEN 'widening' WHEN abs(g.gap_usd) < abs(p.gap_usd) THEN 'narrowing'
            WHEN abs(g.gap_usd) = abs(p.gap_usd) THEN 'unchanged' END AS gap_trend
FROM gaps g LEFT JOIN gaps p
  ON p.company_name = g.company_name AND p.month_start = g.month_start - INTERVAL 1 YEAR
