-- include: _clean_general
SELECT Record_ID, state_clean AS state, city_clean AS city
FROM gp
