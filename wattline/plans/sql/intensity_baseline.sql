SELECT (SELECT baseline FROM monthly_baseline) AS monthly_baseline,
       (SELECT baseline FROM daily_baseline) AS daily_baseline,
       (SELECT sum(square_meters) FROM dim) AS total_area
