SELECT sitename, CAST(round(CAST(CAST(avg_energy_per_sqm AS VARCHAR) AS DECIMAL(38,10)), 2) AS DOUBLE) AS efficiency, CAST(round(CAST(CAST(total_usage / 1000.0 AS VARCHAR) AS DECIMAL(38,10)), 0) AS DOUBLE) AS total_usage_MWh, campusname
FROM building_summary ORDER BY avg_energy_per_sqm DESC, sitename LIMIT 10
