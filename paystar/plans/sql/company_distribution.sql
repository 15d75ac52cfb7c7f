-- include: _clean_general
SELECT company_label AS company_name, CAST(count(*) AS BIGINT) AS rows
FROM gp
WHERE Program_Year IN ('2021', '2022', '2023') AND is_maker AND is_specialty
GROUP BY company_label
