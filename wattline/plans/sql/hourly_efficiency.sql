SELECT hour, total_energy, total_energy / (SELECT sum(square_meters) FROM dim) AS energy_per_sqm FROM hourly ORDER BY hour
