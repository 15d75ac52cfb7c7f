-- include: _star
WITH payments AS (SELECT *, upper(rtrim(surgeon_name)) AS account, upper(rtrim(state)) AS account_state FROM star_full),
names AS (SELECT account, account_state, min(surgeon_name) AS surgeon_name FROM payments GROUP BY ALL),
company_years AS (
    SELECT account, account_state, payment_year, company_name, is_focal, sum(payment_usd) AS usd FROM payments GROUP BY ALL),
years AS (SELECT CAST(range AS INTEGER) AS payment_year FROM range(2021, 2024)),
wide AS (
    SELECT n.surgeon_name, n.account_state AS state, y.payment_year,
           coalesce((SELECT sum(usd) FROM company_years c WHERE c.account = n.account AND c.account_state = n.account_state
                     AND c.payment_year = y.payment_year AND is_focal), 0) AS focal_usd,
           coalesce((SELECT sum(usd) FROM company_years c WHERE c.account = n.account AND c.account_state = n.account_state
                     AND c.payment_year = y.payment_year - 1 AND is_focal), 0) AS prior_focal_usd,
           (SELECT sum(usd) FROM company_years c WHERE c.account = n.account AND c.account_state = n.account_state
            AND c.payment_year = y.payment_year) AS all_usd,
           r.company_name AS top_rival, r.usd AS top_rival_usd
    FROM names n CROSS JOIN years y
    LEFT JOIN (SELECT * FROM company_years WHERE NOT is_focal
               QUALIFY row_number() OVER (PARTITION BY account, account_state, payment_year
                                          ORDER BY usd DESC, company_name) = 1) r
      ON r.account = n.account AND r.account_state = n.account_state AND r.payment_year = y.payment_year)
SELECT surgeon_name, state, payment_year,
       CASE WHEN prior_focal_usd = 0 THEN 'New' WHEN focal_usd = 0 THEN 'Lapsed' ELSE 'Retained' END AS status,
       CAST(focal_usd AS DECIMAL(24,2)) AS focal_usd, CAST(prior_focal_usd AS DECIMAL(24,2)) AS prior_focal_usd,
       CAST(focal_usd AS DOUBLE) * 100 / CAST(all_usd AS DOUBLE) AS share_pct,
       top_rival, CAST(top_rival_usd AS DECIMAL(24,2)) AS top_rival_usd
FROM wide WHERE focal_usd > 0 OR prior_focal_usd > 0
