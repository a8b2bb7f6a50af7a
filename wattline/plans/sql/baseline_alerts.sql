SELECT t.meterid, t.sitename, t.utility, t.readingtime, t.readingvalue, b.baseline_value,
       t.readingvalue / nullif(b.baseline_value, 0) AS ratio
FROM trend_in t JOIN alert_baselines b ON t.sitename = b.sitename AND t.utility = b.utility
WHERE t.readingvalue > 1.5 * b.baseline_value
