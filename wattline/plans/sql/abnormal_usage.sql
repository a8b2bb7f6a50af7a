, registers AS (
    SELECT meterid FROM meter_directory WHERE readingkind = 'register'
),
usages AS (
    SELECT meterid, readingtime, readingvalue AS usage FROM settled WHERE meterid NOT IN (FROM registers)
    UNION ALL
    SELECT meterid, readingtime, usage / hours FROM register_usage WHERE usage IS NOT NULL
),
placed AS (
    SELECT *, date_trunc('hour', readingtime AT TIME ZONE 'UTC') AS hour,
           hour(readingtime AT TIME ZONE 'UTC') AS hour_of_day,
           isodow(readingtime AT TIME ZONE 'UTC') > 5 AS weekend
    FROM usages
),
typical AS (
    SELECT meterid, hour_of_day, weekend, median(usage) AS median_usage FROM placed GROUP BY ALL
),
spreads AS (
    SELECT meterid, hour_of_day, weekend, any_value(median_usage) AS median_usage, median(abs(usage - median_usage)) AS spread
    FROM placed JOIN typical USING (meterid, hour_of_day, weekend)
    GROUP BY ALL
),
found AS (
    SELECT *, CASE WHEN spread > 0 THEN (usage - median_usage) / spread END AS score
    FROM placed JOIN spreads USING (meterid, hour_of_day, weekend)
    WHERE usage - median_usage > 10 * spread
)
SELECT meterid, readingtime, usage, median_usage, spread, score, n_meters
FROM found JOIN (SELECT hour, count(DISTINCT meterid) AS n_meters FROM found GROUP BY hour) USING (hour)
