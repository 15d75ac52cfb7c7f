-- include: _clean_general
WITH per_year AS (
    SELECT program_year AS source_year, count(*) AS rows_read, count_if(is_kept) AS rows_kept,
           count_if(is_kept AND NOT is_valid) AS rows_invalid
    FROM gp_staging
    WHERE program_year IN ('2021', '2022', '2023')
    GROUP BY program_year),
both_levels AS (
    SELECT * FROM per_year
    UNION ALL
    SELECT 'ALL', sum(rows_read), sum(rows_kept), sum(rows_invalid) FROM per_year)
SELECT source_year, CAST(rows_read AS BIGINT) AS rows_read, CAST(rows_kept AS BIGINT) AS rows_kept,
       CAST((CAST(rows_kept AS HUGEINT) * 2000 + rows_read) // (2 * rows_read) AS DOUBLE) / 10 AS pct_kept,
       CAST(rows_invalid AS BIGINT) AS rows_invalid,
       CASE WHEN rows_kept > 0
            THEN CAST((CAST(rows_invalid AS HUGEINT) * 2000 + rows_kept) // (2 * rows_kept) AS DOUBLE) / 10 END
           AS pct_invalid
FROM both_levels
