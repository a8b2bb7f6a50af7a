SELECT ts, hour_ts, date, meterid, siteid, sitename, utility, readingvalue, readingunits, buildingname, campusname,
       grossarea, latitude, longitude, temperature_2m, relative_humidity_2m, precipitation, wind_speed_10m, cloud_cover,
       apparent_temperature
FROM enriched
ORDER BY ts
