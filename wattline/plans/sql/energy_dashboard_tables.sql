SELECT * FROM kpis ORDER BY day
