-- include: _star
-- include: _ns_rows
-- include: _surgeon_ranks
SELECT surgeon_name, specialty, state, city, hospital_name, region, sales_district, company_name, payment_year,
       total_paid, payment_count, payment_type_count, largest_single_payment, first_payment_date,
       most_recent_payment, relationship_months, national_rank,
       CASE WHEN group_rows > 1 THEN CAST(asc_rank - 1 AS DOUBLE) / (group_rows - 1) ELSE 0.0 END
           AS percentile_score
FROM ranked
