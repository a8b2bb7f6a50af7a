SELECT sitename, excess_energy_kwh, cumulative_pct FROM priority WHERE cumulative_pct <= 95
ORDER BY excess_energy_kwh DESC, month, sitename, utility LIMIT 15
