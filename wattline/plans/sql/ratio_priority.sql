SELECT high_ratio, count(*) AS n_sites, 100.0 * count(*) / (SELECT count(*) FROM building_summary) AS share_of_sites_pct,
       avg(avg_energy_per_sqm) AS avg_intensity
FROM (SELECT *, avg_energy_per_sqm >= 1.8 * (SELECT baseline FROM daily_baseline) AS high_ratio FROM building_summary) x
GROUP BY high_ratio ORDER BY high_ratio NULLS FIRST
