SELECT * FROM ratios ORDER BY inefficiency_ratio DESC NULLS LAST, month, sitename, utility
