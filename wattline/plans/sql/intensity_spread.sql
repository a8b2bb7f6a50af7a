SELECT max_intensity, min_intensity, median_intensity,
       max_intensity / nullif(min_intensity, 0) AS max_to_min, max_intensity / nullif(median_intensity, 0) AS max_to_median
FROM (
    SELECT max(avg_energy_per_sqm) AS max_intensity, min(avg_energy_per_sqm) AS min_intensity,
           quantile_cont(avg_energy_per_sqm, 0.5) AS median_intensity
    FROM building_summary
) x
