monthly AS (
    SELECT d.year, d.month, d.month_name, d.month_short, d.quarter_name, make_date(d.year, d.month, 1) AS month_start,
           s.company_name, s.is_focal, CAST(sum(s.payment_usd) AS DECIMAL(24,2)) AS monthly_total,
           CAST(count(DISTINCT s.surgeon_key) AS BIGINT) AS active_surgeons,
           CAST(count(*) AS BIGINT) AS payment_records,
           d.year * 12 + d.month AS month_index
    FROM star_ns s JOIN dim_date d ON s.date_key = d.date_key
    WHERE d.year BETWEEN 2021 AND 2023
    GROUP BY d.year, d.month, d.month_name, d.month_short, d.quarter_name, s.company_name, s.is_focal)
