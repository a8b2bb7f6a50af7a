SELECT m.utility, m.baseline AS monthly_baseline, m.n AS monthly_rows, d.baseline AS daily_baseline, d.n AS daily_rows
FROM (SELECT utility, avg(energy_per_sqm) AS baseline, count(*) AS n FROM monthly_eff GROUP BY utility) m
JOIN (SELECT utility, avg(energy_per_sqm) AS baseline, count(*) AS n FROM daily_eff GROUP BY utility) d ON m.utility = d.utility
