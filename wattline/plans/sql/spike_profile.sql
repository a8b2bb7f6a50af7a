SELECT count(*) AS n_spikes, min(ts) AS first_ts, max(ts) AS last_ts,
       count(DISTINCT CAST(ts AT TIME ZONE 'UTC' AS DATE)) AS n_days,
       count(*) FILTER (WHERE hour(ts AT TIME ZONE 'UTC') IN (22, 23, 0, 1, 2, 3, 4, 5)) AS n_overnight
FROM (SELECT readingtime AS ts FROM trend_in ORDER BY readingvalue DESC, readingtime, meterid LIMIT 20) s
