SELECT day, total_usage, avg_energy_per_sqm FROM kpis ORDER BY day
