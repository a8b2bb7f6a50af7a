-- Every site key against every building key, by edit distance.
, site_keys AS (
    SELECT regexp_replace(regexp_replace(replace(lower(trim(sitename)), '&', ' and '), '[^a-z0-9 ]', ' ', 'g'), '\s+', ' ', 'g') AS site_name_key,
           count(*) AS n_readings
    FROM meter_readings
    WHERE sitename IS NOT NULL
    GROUP BY ALL
),
close AS (
    SELECT s.site_name_key, b.buildingname,
           CASE WHEN s.site_name_key = b.match_key THEN 1.0::DOUBLE
                ELSE 1 - levenshtein(s.site_name_key, b.match_key)::DOUBLE / greatest(length(s.site_name_key), length(b.match_key)) END AS similarity
    FROM site_keys s, (SELECT DISTINCT match_key, buildingname FROM building_index) b
    WHERE 7 * levenshtein(s.site_name_key, b.match_key) <= greatest(length(s.site_name_key), length(b.match_key))
),
best AS (
    SELECT site_name_key, similarity, count(DISTINCT buildingname) AS n_buildings, min(buildingname) AS buildingname
    FROM close
    GROUP BY site_name_key, similarity
    QUALIFY similarity = max(similarity) OVER (PARTITION BY site_name_key)
)
SELECT site_name_key, n_readings, similarity, coalesce(n_buildings, 0) AS n_buildings,
       CASE WHEN n_buildings = 1 THEN buildingname END AS buildingname
FROM site_keys LEFT JOIN best USING (site_name_key)
