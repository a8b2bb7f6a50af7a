SELECT day, n_buildings, CAST(round(CAST(CAST(total_usage / 1000000.0 AS VARCHAR) AS DECIMAL(38,10)), 2) AS DOUBLE) AS total_GWh, CAST(round(CAST(CAST(avg_energy_per_sqm AS VARCHAR) AS DECIMAL(38,10)), 2) AS DOUBLE) AS avg_efficiency
FROM kpis ORDER BY day DESC LIMIT 30
