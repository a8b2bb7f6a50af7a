SELECT utility, total, CAST(round(CAST(CAST(100.0 * total / nullif(sum(total) OVER (), 0) AS VARCHAR) AS DECIMAL(38,10)), 1) AS DOUBLE) AS share_pct
FROM utility_totals
ORDER BY total DESC, utility
