, degrees AS (
    SELECT date_trunc('day', date AT TIME ZONE 'UTC') AS day, greatest(0, 18 - avg(temperature_2m)) AS degrees
    FROM (SELECT DISTINCT date, temperature_2m FROM weather_hourly)
    GROUP BY ALL
    HAVING avg(temperature_2m) IS NOT NULL
),
days AS (
    SELECT e.*, d.degrees FROM building_energy e JOIN degrees d ON e.day = d.day
),
fits AS (
    SELECT buildingname, utility, count(*) AS n_fit_days, regr_intercept(energy_kwh, degrees) AS base_kwh,
           regr_slope(energy_kwh, degrees) AS kwh_per_degree
    FROM days
    WHERE month(day) < 4
    GROUP BY ALL
    HAVING count(DISTINCT degrees) > 1
)
SELECT *, CASE WHEN expected_kwh > 0 THEN 100 * (actual_kwh - expected_kwh) / expected_kwh END AS change_pct
FROM (
    SELECT buildingname, utility, n_fit_days, base_kwh, kwh_per_degree, count(*) AS n_days, sum(energy_kwh) AS actual_kwh,
           sum(base_kwh + kwh_per_degree * degrees) AS expected_kwh
    FROM days JOIN fits USING (buildingname, utility)
    WHERE month(day) = 4
    GROUP BY ALL
)
