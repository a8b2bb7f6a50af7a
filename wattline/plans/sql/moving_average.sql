SELECT k.day, k.total_usage,
       (SELECT avg(p.total_usage) FROM kpis p WHERE p.day BETWEEN k.day - INTERVAL 6 DAY AND k.day) AS moving_avg
FROM kpis k ORDER BY k.day
