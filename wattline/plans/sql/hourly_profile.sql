SELECT hour, avg(total_energy) AS avg_usage FROM hourly GROUP BY hour ORDER BY hour
