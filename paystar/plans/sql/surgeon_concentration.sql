-- include: _star
WITH per_surgeon AS (
    SELECT company_name, payment_year, surgeon_key, CAST(sum(payment_usd) AS DECIMAL(24,2)) AS total_usd
    FROM star_ns GROUP BY company_name, payment_year, surgeon_key),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY company_name, payment_year ORDER BY total_usd DESC) AS r
    FROM per_surgeon)
SELECT company_name, payment_year, CAST(count(*) AS BIGINT) AS surgeons,
       CAST(sum(total_usd) AS DECIMAL(24,2)) AS total_usd,
       CAST(coalesce(sum(total_usd) FILTER (WHERE r <= 25), 0) AS DECIMAL(24,2)) AS top_total_usd,
       CAST(coalesce(sum(total_usd) FILTER (WHERE r <= 25), 0) AS DOUBLE) * 100 / CAST(sum(total_usd) AS DOUBLE)
           AS top_share_pct
FROM ranked
GROUP BY company_name, payment_year
