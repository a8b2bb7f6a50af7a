SELECT sitename, day, utility,
       CAST(square_meters AS DOUBLE) AS square_meters, CAST(n_readings AS DOUBLE) AS n_readings,
       CAST(isodow(day) - 1 AS DOUBLE) AS day_of_week, CAST(is_priority AS DOUBLE) AS is_priority,
       CAST(energy_per_sqm AS DOUBLE) AS energy_per_sqm
FROM flagged
WHERE square_meters IS NOT NULL AND n_readings IS NOT NULL AND is_priority IS NOT NULL AND energy_per_sqm IS NOT NULL
