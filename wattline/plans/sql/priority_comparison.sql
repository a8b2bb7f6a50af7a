, group_ranked AS (
    SELECT is_priority, utility, energy_per_sqm,
           row_number() OVER (PARTITION BY is_priority, utility ORDER BY energy_per_sqm) AS pos,
           count(*) OVER (PARTITION BY is_priority, utility) AS n
    FROM flagged
),
group_p90 AS (
    SELECT is_priority, utility, max(energy_per_sqm) FILTER (WHERE pos = ceil(0.9 * n)) AS p90_energy_per_sqm
    FROM group_ranked GROUP BY ALL
)
SELECT f.is_priority, f.utility, count(DISTINCT f.sitename) AS n_buildings, sum(f.total_usage) AS total_usage,
       avg(f.energy_per_sqm) AS avg_energy_per_sqm, any_value(p.p90_energy_per_sqm) AS p90_energy_per_sqm
FROM flagged f JOIN group_p90 p ON f.is_priority = p.is_priority AND f.utility = p.utility
GROUP BY f.is_priority, f.utility
ORDER BY f.utility, f.is_priority
