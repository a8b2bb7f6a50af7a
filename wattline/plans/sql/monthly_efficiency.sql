SELECT * FROM monthly_eff
