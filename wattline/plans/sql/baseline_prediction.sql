SELECT day, sitename, utility, energy_per_sqm, (SELECT baseline FROM daily_baseline) AS baseline_prediction
FROM daily_eff
