SELECT count(*) AS n_readings,
       count(*) FILTER (WHERE readingtime IS NULL) AS null_timestamps,
       count(*) FILTER (WHERE in_p) AS n_in_period,
       CASE WHEN count(*) FILTER (WHERE in_p) > 0
            THEN 100.0 * count(*) FILTER (WHERE in_p AND has_b) / count(*) FILTER (WHERE in_p) END AS pct_building_matched,
       CASE WHEN count(*) FILTER (WHERE in_p) > 0
            THEN 100.0 * count(*) FILTER (WHERE in_p AND has_w) / count(*) FILTER (WHERE in_p) END AS pct_weather_matched
FROM (
    SELECT readingtime,
           coalesce(readingtime >= TIMESTAMPTZ '2025-01-01 00:00:00+00' AND readingtime < TIMESTAMPTZ '2025-05-01 00:00:00+00', false) AS in_p,
           coalesce(regexp_replace(regexp_replace(replace(lower(trim(sitename)), '&', ' and '), '[^a-z0-9 ]', ' ', 'g'), '\s+', ' ', 'g') IN (SELECT match_key FROM building_index), false) AS has_b,
           coalesce(date_trunc('hour', readingtime AT TIME ZONE 'UTC') IN (SELECT date_trunc('hour', date AT TIME ZONE 'UTC') FROM weather_hourly), false) AS has_w
    FROM meter_readings
) x
