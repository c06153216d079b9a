SELECT * FROM wind_days
