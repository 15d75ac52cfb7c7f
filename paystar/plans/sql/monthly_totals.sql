-- include: _star
-- include: _monthly
SELECT year, month, month_name, month_short, quarter_name, month_start, company_name, is_focal, monthly_total,
       active_surgeons, payment_records
FROM monthly
