, measured AS (
    SELECT meterid, date_trunc('hour', readingtime AT TIME ZONE 'UTC') AS hour, sum(readingvalue) AS usage
    FROM settled
    WHERE meterid NOT IN (SELECT meterid FROM meter_directory WHERE readingkind = 'register')
    GROUP BY ALL
),
grid AS (
    SELECT meterid, hour, isodow(hour) AS weekday, hour(hour) AS hour_of_day
    FROM (SELECT DISTINCT meterid FROM measured),
         generate_series(TIMESTAMP '2025-01-01 00:00:00', TIMESTAMP '2025-04-30 23:00:00', INTERVAL 1 HOUR) AS g(hour)
),
by_weekday AS (
    SELECT meterid, isodow(hour) AS weekday, hour(hour) AS hour_of_day, median(usage) AS weekday_usage FROM measured GROUP BY ALL
),
by_hour AS (
    SELECT meterid, hour(hour) AS hour_of_day, median(usage) AS hour_usage FROM measured GROUP BY ALL
),
by_meter AS (
    SELECT meterid, median(usage) AS meter_usage FROM measured GROUP BY ALL
)
SELECT meterid, hour, coalesce(usage, weekday_usage, hour_usage, meter_usage) AS usage,
       CASE WHEN usage IS NOT NULL THEN 'measured' WHEN weekday_usage IS NOT NULL THEN 'weekday'
            WHEN hour_usage IS NOT NULL THEN 'hour' ELSE 'meter' END AS basis
FROM grid
LEFT JOIN measured USING (meterid, hour)
LEFT JOIN by_weekday USING (meterid, weekday, hour_of_day)
LEFT JOIN by_hour USING (meterid, hour_of_day)
JOIN by_meter USING (meterid)
