SELECT * FROM hourly ORDER BY hour
