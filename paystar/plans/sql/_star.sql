geo(state, state_name, region, sales_district) AS (VALUES
    ('AL','Alabama','South','Southeast'), ('AK','Alaska','West','Pacific'), ('AZ','Arizona','West','Mountain West'),
    ('AR','Arkansas','South','South Central'), ('CA','California','West','Pacific'), ('CO','Colorado','West','Mountain West'),
    ('CT','Connecticut','Northeast','New England'), ('DE','Delaware','Northeast','Mid-Atlantic'), ('FL','Florida','South','Southeast'),
    ('GA','Georgia','South','Southeast'), ('HI','Hawaii','West','Pacific'), ('ID','Idaho','West','Mountain West'),
    ('IL','Illinois','Midwest','Great Lakes'), ('IN','Indiana','Midwest','Great Lakes'), ('IA','Iowa','Midwest','Plains'),
    ('KS','Kansas','Midwest','Plains'), ('KY','Kentucky','South','Southeast'), ('LA','Louisiana','South','South Central'),
    ('ME','Maine','Northeast','New England'), ('MD','Maryland','Northeast','Mid-Atlantic'), ('MA','Massachusetts','Northeast','New England'),
    ('MI','Michigan','Midwest','Great Lakes'), ('MN','Minnesota','Midwest','Plains'), ('MS','Mississippi','South','South Central'),
    ('MO','Missouri','Midwest','Plains'), ('MT','Montana','West','Mountain West'), ('NE','Nebraska','Midwest','Plains'),
    ('NV','Nevada','West','Mountain West'), ('NH','New Hampshire','Northeast','New England'), ('NJ','New Jersey','Northeast','Mid-Atlantic'),
    ('NM','New Mexico','West','Mountain West'), ('NY','New York','Northeast','Mid-Atlantic'), ('NC','North Carolina','South','Southeast'),
    ('ND','North Dakota','Midwest','Plains'), ('OH','Ohio','Midwest','Great Lakes'), ('OK','Oklahoma','South','South Central'),
    ('OR','Oregon','West','Pacific'), ('PA','Pennsylvania','Northeast','Mid-Atlantic'), ('RI','Rhode Island','Northeast','New England'),
    ('SC','South Carolina','South','Southeast'), ('SD','South Dakota','Midwest','Plains'), ('TN','Tennessee','South','Southeast'),
    ('TX','Texas','South','South Central'), ('UT','Utah','West','Mountain West'), ('VT','Vermont','Northeast','New England'),
    ('VA','Virginia','South','Mid-Atlantic'), ('WA','Washington','West','Pacific'), ('WV','West Virginia','South','Mid-Atlantic'),
    ('WI','Wisconsin','Midwest','Great Lakes'), ('WY','Wyoming','West','Mountain West')),
dim_geography AS (
    SELECT CAST(row_number() OVER (ORDER BY state_name) AS INTEGER) AS geo_key, state, state_name, region, sales_district
    FROM geo),
dim_company(company_key, company_name, company_tier, is_focal, is_competitor) AS (VALUES
    (1, 'Stryker', 'Large Cap', true, false), (2, 'Zimmer Biomet', 'Large Cap', false, true),
    (3, 'J&J MedTech', 'Large Cap', false, true), (4, 'Smith+Nephew', 'Large Cap', false, true),
    (5, 'Arthrex', 'Mid Size', false, true), (6, 'Wright Medical', 'Mid Size', false, true),
    (7, 'Other Ortho', 'Niche', false, true)),
dim_date AS (
    SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_key, CAST(d AS DATE) AS full_date,
           CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter,
           'Q' || quarter(d) || ' ' || year(d) AS quarter_name, CAST(month(d) AS INTEGER) AS month,
           strftime(d, '%B') AS month_name, left(strftime(d, '%B'), 3) AS month_short,
           CAST((dayofyear(d) + dayofweek(date_trunc('year', d)) - 1) // 7 + 1 AS INTEGER) AS week_of_year,
           CAST(dayofweek(d) + 1 AS INTEGER) AS day_of_week,
           dayofweek(d) NOT IN (0, 6) AS is_weekday
    FROM range(DATE '2018-01-01', DATE '2026-01-01', INTERVAL 1 DAY) t(d)),
surgeon_groups AS (
    SELECT upper(rtrim(surgeon_name)) AS k1, upper(rtrim(npi)) AS k2, upper(rtrim(specialty)) AS k3,
           upper(rtrim(city)) AS k4, upper(rtrim(state)) AS k5, upper(rtrim(hospital_name)) AS k6,
           min(surgeon_name) AS surgeon_name, min(npi) AS npi, min(specialty) AS specialty, min(city) AS city,
           min(state) AS state, min(hospital_name) AS hospital_name
    FROM staged_payments
    WHERE length(trim(surgeon_name)) > 0 AND upper(rtrim(state)) IN (SELECT state FROM geo)
    GROUP BY 1, 2, 3, 4, 5, 6),
dim_surgeon_k AS (
    SELECT CAST(row_number() OVER (ORDER BY k1, k2, k3, k4, k5, k6) AS INTEGER) AS surgeon_key, *
    FROM surgeon_groups),
dim_surgeon AS (
    SELECT surgeon_key, surgeon_name, npi, specialty, city, state, hospital_name FROM dim_surgeon_k),
pay AS (
    SELECT r.*, upper(rtrim(r.surgeon_name)) AS m1, upper(rtrim(r.npi)) AS m2, upper(rtrim(r.specialty)) AS m3,
           upper(rtrim(r.city)) AS m4, upper(rtrim(r.state)) AS m5, upper(rtrim(r.hospital_name)) AS m6,
           c.company_key, c.is_focal, g.geo_key, g.region, g.sales_district, d.date_key, d.full_date
    FROM staged_payments r
    JOIN dim_company c ON r.company_name = c.company_name
    JOIN dim_geography g ON upper(rtrim(r.state)) = g.state
    JOIN dim_date d ON d.full_date = r.payment_date
    WHERE r.payment_usd > 0),
star_ns AS (
    SELECT p.record_id, p.payment_usd, p.payment_type, p.payment_year, p.payment_month, p.payment_quarter,
           p.device_name, p.full_date, p.date_key, p.company_key, p.company_name, p.is_focal, p.geo_key, p.region,
           p.sales_district, s.surgeon_key, s.surgeon_name, s.npi, s.specialty, s.city, s.state, s.hospital_name
    FROM pay p JOIN dim_surgeon_k s ON p.m1 = s.k1 AND p.m5 = s.k5),
star_full AS (
    SELECT p.record_id, p.payment_usd, p.payment_type, p.payment_year, p.payment_month, p.payment_quarter,
           p.device_name, p.full_date, p.date_key, p.company_key, p.company_name, p.is_focal, p.geo_key, p.region,
           p.sales_district, s.surgeon_key, s.surgeon_name, s.npi, s.specialty, s.city, s.state, s.hospital_name
    FROM pay p JOIN dim_surgeon_k s
      ON p.m1 = s.k1 AND p.m2 = s.k2 AND p.m3 = s.k3 AND p.m4 = s.k4 AND p.m5 = s.k5 AND p.m6 = s.k6)
