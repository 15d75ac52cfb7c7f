-- include: _star
SELECT geo_key, state, state_name, region, sales_district FROM dim_geography
