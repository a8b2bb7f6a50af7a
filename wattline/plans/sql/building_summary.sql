SELECT * FROM building_summary ORDER BY avg_energy_per_sqm DESC, sitename
