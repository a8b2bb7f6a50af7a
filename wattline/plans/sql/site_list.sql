SELECT DISTINCT sitename FROM in_period ORDER BY sitename NULLS FIRST
