SELECT * FROM rain_days
