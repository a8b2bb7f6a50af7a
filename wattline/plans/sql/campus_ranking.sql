SELECT campusname, count(*) AS n_sites, sum(total_usage) AS total_usage, avg(avg_energy_per_sqm) AS avg_site_intensity,
       CAST(rank() OVER (ORDER BY avg(avg_energy_per_sqm) DESC NULLS LAST) AS INTEGER) AS intensity_rank
FROM building_summary GROUP BY campusname ORDER BY intensity_rank, campusname NULLS FIRST
