-- include: _star
-- include: _ns_rows
-- include: _surgeon_ranks
SELECT national_rank, surgeon_name, specialty, state, city, hospital_name, sales_district, company_name,
       '$' || format('{:,}', CAST(round(total_paid, 0) AS HUGEINT)) AS total_paid_fmt,
       payment_count, payment_type_count,
       '$' || format('{:,}', CAST(round(largest_single_payment, 0) AS HUGEINT)) AS largest_payment_fmt,
       relationship_months,
       CASE WHEN group_rows > 1
            THEN CAST(((asc_rank - 1) * 2000 + (group_rows - 1)) // (2 * (group_rows - 1)) AS DOUBLE) / 10
            ELSE 0.0 END AS pct_rank
FROM ranked
WHERE company_name = 'Stryker' AND national_rank <= 25
ORDER BY national_rank
