SELECT utility, count(DISTINCT sitename) AS n_buildings, count(*) AS n_rows, sum(total_usage) AS total_usage,
       avg(energy_per_sqm) AS avg_energy_per_sqm
FROM daily_eff
GROUP BY utility
ORDER BY total_usage DESC, utility
