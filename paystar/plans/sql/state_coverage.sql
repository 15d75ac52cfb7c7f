-- include: _star
SELECT s.state, s.payment_year, CAST(count(*) AS BIGINT) AS records,
       CAST(sum(s.payment_usd) AS DECIMAL(24,2)) AS total_usd,
       bool_or(g.state IS NOT NULL) AS in_geography
FROM staged_payments s LEFT JOIN dim_geography g ON upper(rtrim(s.state)) = g.state
GROUP BY s.state, s.payment_year
