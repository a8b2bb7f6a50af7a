SELECT * FROM daily_eff
