, comparison AS (
    SELECT is_priority, utility, count(DISTINCT sitename) AS n_buildings, sum(total_usage) AS total_usage,
           avg(energy_per_sqm) AS avg_energy_per_sqm
    FROM flagged GROUP BY ALL
)
SELECT CASE WHEN is_priority = 1 THEN 'Priority' ELSE 'Normal' END AS category, utility, n_buildings,
       CAST(round(CAST(CAST(avg_energy_per_sqm AS VARCHAR) AS DECIMAL(38,10)), 2) AS DOUBLE) AS avg_efficiency, CAST(round(CAST(CAST(total_usage / 1000000.0 AS VARCHAR) AS DECIMAL(38,10)), 2) AS DOUBLE) AS total_usage_GWh
FROM comparison ORDER BY utility, is_priority
