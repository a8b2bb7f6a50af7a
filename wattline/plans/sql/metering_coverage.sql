SELECT sitename, count(DISTINCT meterid) AS n_meters, CAST(2880 AS BIGINT) AS hours_in_period,
       count(DISTINCT date_trunc('hour', readingtime AT TIME ZONE 'UTC')) AS hours_with_readings,
       100.0 * count(DISTINCT date_trunc('hour', readingtime AT TIME ZONE 'UTC')) / 2880 AS coverage_pct,
       count(DISTINCT date_trunc('hour', readingtime AT TIME ZONE 'UTC')) = 2880 AS complete
FROM trend_in
GROUP BY sitename
ORDER BY coverage_pct DESC, sitename
