SELECT * FROM excess
