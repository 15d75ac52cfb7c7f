-- include: _star
WITH counts AS (
    SELECT (SELECT count(*) FROM staged_payments) AS staging_rows,
           (SELECT count(*) FROM star_ns) AS fact_rows,
           (SELECT count(*) FROM staged_payments r
             WHERE NOT EXISTS (SELECT 1 FROM star_ns f WHERE f.record_id = r.record_id)) AS unmatched_rows)
SELECT CAST(staging_rows AS BIGINT) AS staging_rows, CAST(fact_rows AS BIGINT) AS fact_rows,
       CAST(unmatched_rows AS BIGINT) AS unmatched_rows,
       CAST((CAST(unmatched_rows AS HUGEINT) * 2000 + staging_rows) // (2 * staging_rows) AS DOUBLE) / 10
           AS unmatched_pct,
       CAST((CAST(unmatched_rows AS HUGEINT) * 2000 + staging_rows) // (2 * staging_rows) AS DOUBLE) / 10 > 10.0
           AS needs_attention,
       CAST(fact_rows - (staging_rows - unmatched_rows) AS BIGINT) AS excess_fact_rows
FROM counts
