SELECT *, drop_pct < 30 AS flat_load
FROM (
    SELECT *, CASE WHEN peak_avg > 0 THEN 100 * (1 - overnight_avg / peak_avg) END AS drop_pct
    FROM (
        SELECT sitename, utility, avg(mean) FILTER (WHERE hour >= 22 OR hour <= 5) AS overnight_avg, max(mean) AS peak_avg,
               min(hour) FILTER (WHERE mean = highest) AS peak_hour
        FROM (
            SELECT *, max(mean) OVER (PARTITION BY sitename, utility) AS highest
            FROM (
                SELECT sitename, utility, hour(readingtime AT TIME ZONE 'UTC') AS hour, avg(readingvalue) AS mean
                FROM trend_in
                GROUP BY ALL
            )
        )
        GROUP BY sitename, utility
        HAVING count(*) FILTER (WHERE hour >= 22 OR hour <= 5) > 0 AND count(*) FILTER (WHERE hour BETWEEN 6 AND 21) > 0
    )
)
