SELECT sitename, avg_energy_per_sqm,
       coalesce(avg_energy_per_sqm > (SELECT baseline FROM daily_baseline), false) AS above_baseline
FROM building_summary
