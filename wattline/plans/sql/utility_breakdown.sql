SELECT utility, count(DISTINCT sitename) AS num_buildings, CAST(round(CAST(CAST(sum(total_usage) / 1000000.0 AS VARCHAR) AS DECIMAL(38,10)), 2) AS DOUBLE) AS total_GWh,
       CAST(round(CAST(CAST(avg(energy_per_sqm) AS VARCHAR) AS DECIMAL(38,10)), 2) AS DOUBLE) AS avg_efficiency
FROM daily_eff GROUP BY utility ORDER BY total_GWh DESC, utility
