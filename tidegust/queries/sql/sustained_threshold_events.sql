SELECT *, row_number() OVER (ORDER BY x)::INT AS day_no FROM wind_days
