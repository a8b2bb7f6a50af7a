SELECT DISTINCT sitename, energy_per_sqm FROM daily_eff WHERE energy_per_sqm IS NOT NULL
ORDER BY energy_per_sqm DESC, sitename LIMIT 15
