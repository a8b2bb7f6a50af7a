SELECT month, total_usage FROM monthly_totals ORDER BY month
