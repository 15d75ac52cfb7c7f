-- include: _star
WITH rows AS (
    SELECT * FROM star_ns WHERE company_name = 'Stryker' AND payment_year = 2023),
t AS (
    SELECT surgeon_key, min(surgeon_name) AS surgeon_name, min(state) AS state,
           CAST(sum(payment_usd) AS DECIMAL(24,2)) AS total_usd,
           sum(payment_usd) FILTER (WHERE payment_type = 'Royalty') AS t_royalty,
           sum(payment_usd) FILTER (WHERE payment_type = 'Consulting') AS t_consulting,
           sum(payment_usd) FILTER (WHERE payment_type = 'Speaking / Education') AS t_speaking,
           sum(payment_usd) FILTER (WHERE payment_type = 'Research') AS t_research,
           sum(payment_usd) FILTER (WHERE payment_type = 'Meals & Events') AS t_meals,
           sum(payment_usd) FILTER (WHERE payment_type = 'Travel') AS t_travel,
           sum(payment_usd) FILTER (WHERE payment_type = 'Other') AS t_other
    FROM rows GROUP BY surgeon_key)
SELECT surgeon_key, surgeon_name, state, total_usd,
       CAST(rank() OVER (ORDER BY total_usd DESC) AS INTEGER) AS surgeon_rank,
       coalesce(CAST(t_royalty AS DOUBLE) * 100 / CAST(total_usd AS DOUBLE), 0) AS pct_royalty,
       coalesce(CAST(t_consulting AS DOUBLE) * 100 / CAST(total_usd AS DOUBLE), 0) AS pct_consulting,
       coalesce(CAST(t_speaking AS DOUBLE) * 100 / CAST(total_usd AS DOUBLE), 0) AS pct_speaking,
       coalesce(CAST(t_research AS DOUBLE) * 100 / CAST(total_usd AS DOUBLE), 0) AS pct_research,
       coalesce(CAST(t_meals AS DOUBLE) * 100 / CAST(total_usd AS DOUBLE), 0) AS pct_meals,
       coalesce(CAST(t_travel AS DOUBLE) * 100 / CAST(total_usd AS DOUBLE), 0) AS pct_travel,
       coalesce(CAST(t_other AS DOUBLE) * 100 / CAST(total_usd AS DOUBLE), 0) AS pct_other
FROM t
