SELECT sitename, CAST(round(CAST(CAST(excess_energy_kwh / 1000.0 AS VARCHAR) AS DECIMAL(38,10)), 1) AS DOUBLE) AS excess_MWh, CAST(round(CAST(CAST(cumulative_pct AS VARCHAR) AS DECIMAL(38,10)), 1) AS DOUBLE) AS cumulative_percent,
       CAST(round(CAST(CAST(inefficiency_ratio AS VARCHAR) AS DECIMAL(38,10)), 2) AS DOUBLE) AS inefficiency_multiplier, month, utility
FROM priority
ORDER BY excess_energy_kwh DESC, month, sitename, utility LIMIT 15
