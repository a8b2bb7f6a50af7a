SELECT sitename, avg_energy_per_sqm, CAST(rn AS INTEGER) AS rank,
       CASE WHEN rn <= 2 THEN 'critical' WHEN rn <= 5 THEN 'high' WHEN rn <= 10 THEN 'medium' WHEN rn <= 15 THEN 'baseline' END AS tier
FROM (SELECT *, row_number() OVER (ORDER BY avg_energy_per_sqm DESC NULLS LAST, sitename) AS rn FROM building_summary) x
ORDER BY rank
