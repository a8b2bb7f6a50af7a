SELECT * FROM pareto ORDER BY excess_energy_kwh DESC, month, sitename, utility
