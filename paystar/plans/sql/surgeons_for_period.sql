-- include: _star
WITH months AS (SELECT CAST(range AS DATE) AS m FROM range(DATE '2021-01-01', DATE '2024-01-01', INTERVAL 1 MONTH)),
periods AS (
    SELECT 'month' AS period_type, m AS first_month, m AS last_month FROM months
    UNION ALL SELECT '12 months', m - INTERVAL 11 MONTH, m FROM months
    UNION ALL SELECT 'quarter', m - INTERVAL 2 MONTH, m FROM months WHERE month(m) % 3 = 0
    UNION ALL SELECT 'year', m - INTERVAL 11 MONTH, m FROM months WHERE month(m) = 12),
paid AS (
    SELECT period_type, CAST(first_month AS DATE) AS first_month, last_month, company_name, surgeon_key
    FROM periods JOIN star_full ON full_date >= first_month AND full_date < last_month + INTERVAL 1 MONTH)
SELECT period_type, first_month, last_month, company_name, count(DISTINCT surgeon_key) AS surgeons FROM paid GROUP BY ALL
UNION ALL
SELECT period_type, first_month, last_month, 'All companies', count(DISTINCT surgeon_key) FROM paid GROUP BY ALL
