SELECT k.day, k.total_usage,
       100.0 * (k.total_usage - p.total_usage) / nullif(p.total_usage, 0) AS pct_change
FROM kpis k LEFT JOIN kpis p ON p.day = k.day - INTERVAL 1 DAY
ORDER BY k.day
