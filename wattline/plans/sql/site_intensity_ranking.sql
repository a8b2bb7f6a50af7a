SELECT sitename, avg(energy_per_sqm) AS avg_eff FROM daily_eff GROUP BY sitename ORDER BY avg_eff DESC, sitename
