SELECT sitename AS building_name, buildingname AS formal_name, campusname AS campus,
       CAST(round(CAST(CAST(CASE WHEN regexp_full_match(regexp_replace(grossarea, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(regexp_replace(grossarea, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS VARCHAR) AS DECIMAL(38,10)), 0) AS DOUBLE) AS size_sqm,
       utility, CAST(round(CAST(CAST(avg(readingvalue) AS VARCHAR) AS DECIMAL(38,10)), 2) AS DOUBLE) AS avg_consumption, count(*) AS readings
FROM enriched
WHERE sitename IS NOT NULL AND readingvalue > 0 AND NOT isnan(readingvalue)
GROUP BY sitename, buildingname, campusname, grossarea, utility
ORDER BY md5(concat_ws(chr(1), '42', coalesce(sitename, chr(0)), coalesce(buildingname, chr(0)), coalesce(campusname, chr(0)),
                       coalesce(grossarea, chr(0)), coalesce(utility, chr(0)))), sitename
LIMIT 10
