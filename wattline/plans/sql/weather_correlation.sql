, usage AS (
    SELECT utility, date_trunc('hour', readingtime AT TIME ZONE 'UTC') AS hour_ts, sum(readingvalue) AS usage
    FROM trend_in GROUP BY ALL
),
temps AS (
    SELECT date_trunc('hour', date AT TIME ZONE 'UTC') AS hour_ts, avg(temperature_2m) AS temperature
    FROM weather_hourly GROUP BY ALL HAVING avg(temperature_2m) IS NOT NULL
),
stats AS (
    SELECT utility, count(*) AS n_hours, covar_pop(usage, temperature) AS c, stddev_pop(usage) AS su, stddev_pop(temperature) AS st
    FROM usage JOIN temps USING (hour_ts) GROUP BY utility
)
SELECT utility, n_hours, CASE WHEN n_hours >= 2 THEN c / nullif(su * st, 0) END AS correlation
FROM stats ORDER BY utility
