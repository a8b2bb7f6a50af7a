SELECT month, utility, buildingname, hour AS peak_hour, demand_kwh, campus_kwh,
       CASE WHEN campus_kwh > 0 THEN 100 * demand_kwh / campus_kwh END AS share_pct
FROM (
    SELECT *, first_value(hour) OVER (PARTITION BY month, utility ORDER BY campus_kwh DESC, hour) AS peak
    FROM (
        SELECT date_trunc('month', hour) AS month, *, sum(demand_kwh) OVER (PARTITION BY utility, hour) AS campus_kwh
        FROM (
            SELECT utility, buildingname, date_trunc('hour', readingtime AT TIME ZONE 'UTC') AS hour, sum(demand_kwh) AS demand_kwh
            FROM metered_energy
            GROUP BY ALL
        )
    )
)
WHERE hour = peak
