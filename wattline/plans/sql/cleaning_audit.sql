SELECT source_file, count(*) AS n_raw,
       count(*) FILTER (WHERE readingtime IS NOT NULL AND readingvalue IS NOT NULL AND NOT isnan(readingvalue)
                          AND sitename IS NOT NULL AND utility IS NOT NULL) AS n_clean,
       count(*) FILTER (WHERE readingtime IS NULL) AS missing_readingtime,
       count(*) FILTER (WHERE readingvalue IS NULL OR isnan(readingvalue)) AS missing_readingvalue,
       count(*) FILTER (WHERE sitename IS NULL) AS missing_sitename,
       count(*) FILTER (WHERE utility IS NULL) AS missing_utility
FROM meter_readings
GROUP BY ROLLUP (source_file)
