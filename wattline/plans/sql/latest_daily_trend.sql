SELECT * FROM daily ORDER BY day DESC, sitename, utility LIMIT 10
