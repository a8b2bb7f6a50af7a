-- Every distinct reading time against all observations of the three hours before it.
, times AS (
    SELECT DISTINCT readingtime FROM trend_in
),
observed AS (
    SELECT t.readingtime,
           max(w.date) AS observed_at,
           arg_max(temperature_2m, w.date) FILTER (NOT isnan(temperature_2m)) AS temperature_2m,
           arg_max(relative_humidity_2m, w.date) FILTER (NOT isnan(relative_humidity_2m)) AS relative_humidity_2m,
           arg_max(apparent_temperature, w.date) FILTER (NOT isnan(apparent_temperature)) AS apparent_temperature,
           arg_max(precipitation, w.date) FILTER (NOT isnan(precipitation)) AS precipitation,
           arg_max(wind_speed_10m, w.date) FILTER (NOT isnan(wind_speed_10m)) AS wind_speed_10m,
           arg_max(cloud_cover, w.date) FILTER (NOT isnan(cloud_cover)) AS cloud_cover
    FROM times t
    JOIN weather_hourly w ON w.date <= t.readingtime AND w.date >= t.readingtime - INTERVAL 3 HOUR
    GROUP BY t.readingtime
)
SELECT meterid, sitename, utility, readingtime, readingvalue, observed_at, temperature_2m, relative_humidity_2m,
       apparent_temperature, precipitation, wind_speed_10m, cloud_cover
FROM trend_in LEFT JOIN observed USING (readingtime)
