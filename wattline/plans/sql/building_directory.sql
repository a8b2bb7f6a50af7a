SELECT DISTINCT sitename, buildingname, campusname, grossarea FROM site_matches WHERE grossarea IS NOT NULL
ORDER BY sitename, buildingname, campusname NULLS FIRST, grossarea LIMIT 100
