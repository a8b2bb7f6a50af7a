-- Monthly usage after each delivered file, as running sums over the files in order of their names.
, added AS (
    SELECT source_file, date_trunc('month', readingtime AT TIME ZONE 'UTC') AS month, sitename, utility,
           sum(readingvalue) AS usage, count(*) AS readings
    FROM trend_in
    GROUP BY ALL
)
SELECT source_file, month, sitename, utility,
       sum(usage) OVER earlier AS usage_before, coalesce(sum(readings) OVER earlier, 0) AS readings_before,
       sum(usage) OVER so_far AS usage_after, sum(readings) OVER so_far AS readings_after,
       count(*) OVER earlier > 0 AS restated
FROM added
WINDOW earlier AS (PARTITION BY month, sitename, utility ORDER BY source_file ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       so_far AS (PARTITION BY month, sitename, utility ORDER BY source_file ROWS UNBOUNDED PRECEDING)
