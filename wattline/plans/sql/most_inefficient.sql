SELECT sitename, CAST(round(CAST(CAST(avg(energy_per_sqm) AS VARCHAR) AS DECIMAL(38,10)), 2) AS DOUBLE) AS avg_energy_per_sqm, CAST(round(CAST(CAST(avg(square_meters) AS VARCHAR) AS DECIMAL(38,10)), 0) AS DOUBLE) AS building_size_sqm,
       utility, campusname
FROM daily_eff
GROUP BY sitename, utility, campusname
ORDER BY avg_energy_per_sqm DESC, sitename, utility, campusname NULLS FIRST LIMIT 20
