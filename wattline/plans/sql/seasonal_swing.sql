SELECT arg_max(month, total_usage) AS peak_month, max(total_usage) AS peak_usage,
       arg_min(month, total_usage) AS low_month, min(total_usage) AS low_usage,
       max(total_usage) - min(total_usage) AS gap,
       100.0 * (max(total_usage) - min(total_usage)) / nullif(min(total_usage), 0) AS gap_pct
FROM monthly_totals
