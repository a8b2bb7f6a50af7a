SELECT weekend_avg_usage, weekday_avg_usage,
       100.0 * (weekend_avg_usage - weekday_avg_usage) / nullif(weekday_avg_usage, 0) AS gap_pct
FROM (
    SELECT avg(total_usage) FILTER (WHERE isodow(day) >= 6) AS weekend_avg_usage,
           avg(total_usage) FILTER (WHERE isodow(day) < 6) AS weekday_avg_usage
    FROM kpis
) x
