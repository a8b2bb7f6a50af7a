SELECT utility, total FROM utility_totals ORDER BY total DESC, utility
