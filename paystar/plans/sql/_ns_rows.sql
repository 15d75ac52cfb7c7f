star_rows_for_summary AS (SELECT * FROM star_ns)
