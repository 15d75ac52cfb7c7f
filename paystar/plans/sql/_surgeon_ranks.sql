summary AS (
    SELECT min(surgeon_name) AS surgeon_name, min(specialty) AS specialty, min(state) AS state, min(city) AS city,
           min(hospital_name) AS hospital_name, region, sales_district, company_name, payment_year,
           CAST(sum(payment_usd) AS DECIMAL(24,2)) AS total_paid, CAST(count(*) AS BIGINT) AS payment_count,
           CAST(count(DISTINCT payment_type) AS BIGINT) AS payment_type_count,
           max(payment_usd) AS largest_single_payment, min(full_date) AS first_payment_date,
           max(full_date) AS most_recent_payment,
           CAST(12 * (year(max(full_date)) - year(min(full_date))) + month(max(full_date)) - month(min(full_date))
                AS INTEGER) AS relationship_months
    FROM star_rows_for_summary
    WHERE payment_year = 2023
    GROUP BY upper(rtrim(surgeon_name)), upper(rtrim(specialty)), upper(rtrim(state)), upper(rtrim(city)),
             upper(rtrim(hospital_name)), region, sales_district, company_name, payment_year),
ranked AS (
    SELECT *,
           CAST(rank() OVER (PARTITION BY company_name ORDER BY total_paid DESC) AS INTEGER) AS national_rank,
           CAST(rank() OVER (PARTITION BY company_name ORDER BY total_paid ASC) AS BIGINT) AS asc_rank,
           count(*) OVER (PARTITION BY company_name) AS group_rows
    FROM summary)
