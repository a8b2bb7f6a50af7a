SELECT CAST(floor(avg_energy_per_sqm / 10) * 10 AS BIGINT) AS bucket, count(*) AS n_sites
FROM building_summary WHERE avg_energy_per_sqm IS NOT NULL GROUP BY bucket ORDER BY bucket
