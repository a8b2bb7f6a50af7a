SELECT day, n_buildings, total_usage, CAST(round(CAST(CAST(avg_energy_per_sqm AS VARCHAR) AS DECIMAL(38,10)), 2) AS DOUBLE) AS avg_efficiency FROM kpis ORDER BY day DESC LIMIT 1
