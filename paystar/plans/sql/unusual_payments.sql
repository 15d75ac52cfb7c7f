WITH paid AS (SELECT *, ln(CAST(payment_usd AS DOUBLE)) AS log_usd FROM staged_payments WHERE payment_usd > 0),
centred AS (SELECT *, median(log_usd) OVER (PARTITION BY company_name, payment_type) AS centre FROM paid),
spread AS (SELECT *, median(abs(log_usd - centre)) OVER (PARTITION BY company_name, payment_type) AS spread FROM centred)
SELECT record_id, company_name, payment_type, surgeon_name, state, payment_date, payment_usd,
       exp(centre) AS typical_usd, 0.6745 * (log_usd - centre) / spread AS score
FROM spread WHERE spread > 0 AND 0.6745 * (log_usd - centre) / spread > 3.5
