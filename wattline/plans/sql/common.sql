-- Shared stages of the analysis over the input tables, in DuckDB SQL.
-- Times are compared as UTC instants and bucketed on UTC calendar fields.
WITH
in_period AS (
    SELECT *
    FROM meter_readings
    WHERE readingtime >= TIMESTAMPTZ '2025-01-01 00:00:00+00'
      AND readingtime < TIMESTAMPTZ '2025-05-01 00:00:00+00'
),
clean AS (
    SELECT *
    FROM meter_readings
    WHERE readingtime IS NOT NULL
      AND readingvalue IS NOT NULL AND NOT isnan(readingvalue)
      AND sitename IS NOT NULL
      AND utility IS NOT NULL
),
trend_in AS (
    SELECT * REPLACE (upper(utility) AS utility)
    FROM clean
    WHERE readingtime >= TIMESTAMPTZ '2025-01-01 00:00:00+00'
      AND readingtime < TIMESTAMPTZ '2025-05-01 00:00:00+00'
),
daily AS (
    SELECT date_trunc('day', readingtime AT TIME ZONE 'UTC') AS day, sitename, utility,
           sum(readingvalue) AS total_usage, count(*) AS n_readings
    FROM trend_in
    GROUP BY ALL
),
monthly AS (
    SELECT date_trunc('month', readingtime AT TIME ZONE 'UTC') AS month, sitename, utility,
           sum(readingvalue) AS total_usage, count(*) AS n_readings
    FROM trend_in
    GROUP BY ALL
),
hourly AS (
    SELECT CAST(hour(readingtime AT TIME ZONE 'UTC') AS INTEGER) AS hour, sum(readingvalue) AS total_energy
    FROM trend_in
    GROUP BY ALL
),
building_keys AS (
    SELECT *,
        regexp_replace(regexp_replace(replace(lower(trim(buildingname)), '&', ' and '), '[^a-z0-9 ]', ' ', 'g'), '\s+', ' ', 'g') AS building_name_key,
        regexp_replace(regexp_replace(replace(lower(trim(formalname)), '&', ' and '), '[^a-z0-9 ]', ' ', 'g'), '\s+', ' ', 'g') AS formal_name_key,
        regexp_replace(regexp_replace(replace(lower(trim(alsoknownas)), '&', ' and '), '[^a-z0-9 ]', ' ', 'g'), '\s+', ' ', 'g') AS aka_name_key
    FROM building_metadata
),
-- list_distinct also drops null keys.
building_index AS (
    SELECT b.*, k.match_key
    FROM building_keys b,
         unnest(list_distinct([b.building_name_key, b.formal_name_key, b.aka_name_key])) AS k(match_key)
),
sites AS (
    SELECT DISTINCT sitename FROM in_period
),
site_matches AS (
    SELECT s.sitename, i.buildingname, i.formalname, i.alsoknownas, i.grossarea, i.campusname, i.latitude, i.longitude
    FROM (
        SELECT sitename,
               regexp_replace(regexp_replace(replace(lower(trim(sitename)), '&', ' and '), '[^a-z0-9 ]', ' ', 'g'), '\s+', ' ', 'g') AS site_name_key
        FROM sites
    ) s
    JOIN building_index i ON s.site_name_key = i.match_key
),
site_areas AS (
    SELECT sitename, campusname,
           CASE WHEN regexp_full_match(regexp_replace(grossarea, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                THEN CAST(regexp_replace(grossarea, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS area
    FROM site_matches
),
dim AS (
    SELECT a.sitename, m.square_meters, max(a.campusname) AS campusname
    FROM site_areas a
    JOIN (SELECT sitename, max(area) AS square_meters FROM site_areas WHERE area > 0 GROUP BY sitename) m
      ON a.sitename = m.sitename AND a.area = m.square_meters
    GROUP BY a.sitename, m.square_meters
),
daily_eff AS (
    SELECT d.day, d.sitename, d.utility, d.total_usage, d.n_readings, m.square_meters, m.campusname,
           d.total_usage / m.square_meters AS energy_per_sqm
    FROM daily d JOIN dim m ON d.sitename = m.sitename
),
monthly_eff AS (
    SELECT d.month, d.sitename, d.utility, d.total_usage, d.n_readings, m.square_meters, m.campusname,
           d.total_usage / m.square_meters AS energy_per_sqm
    FROM monthly d JOIN dim m ON d.sitename = m.sitename
),
monthly_baseline AS (
    SELECT avg(energy_per_sqm) AS baseline FROM monthly_eff
),
daily_baseline AS (
    SELECT avg(energy_per_sqm) AS baseline FROM daily_eff
),
ratios AS (
    SELECT e.*, e.energy_per_sqm / nullif(b.baseline, 0) AS inefficiency_ratio
    FROM monthly_eff e, monthly_baseline b
),
excess AS (
    SELECT r.*, r.energy_per_sqm - b.baseline AS excess_energy_per_sqm,
           (r.energy_per_sqm - b.baseline) * r.square_meters AS excess_energy_kwh
    FROM ratios r, monthly_baseline b
    WHERE r.energy_per_sqm - b.baseline > 0
),
pareto AS (
    SELECT *,
           sum(excess_energy_kwh) OVER (ORDER BY excess_energy_kwh DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_excess_kwh,
           100.0 * sum(excess_energy_kwh) OVER (ORDER BY excess_energy_kwh DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
                 / sum(excess_energy_kwh) OVER () AS cumulative_pct
    FROM excess
),
priority AS (
    SELECT * FROM pareto WHERE cumulative_pct <= 80
),
flagged AS (
    SELECT d.*, CASE WHEN d.sitename IN (SELECT sitename FROM priority) THEN 1 ELSE 0 END AS is_priority
    FROM daily_eff d
),
kpis AS (
    SELECT day, count(*) AS n_rows, count(DISTINCT sitename) AS n_buildings, sum(total_usage) AS total_usage,
           avg(energy_per_sqm) AS avg_energy_per_sqm, avg(square_meters) AS avg_square_meters
    FROM daily_eff
    GROUP BY day
),
site_ranked AS (
    SELECT sitename, energy_per_sqm,
           row_number() OVER (PARTITION BY sitename ORDER BY energy_per_sqm) AS pos,
           count(*) OVER (PARTITION BY sitename) AS n
    FROM daily_eff
),
building_summary AS (
    SELECT d.sitename, count(*) AS n_rows, max(d.campusname) AS campusname, avg(d.square_meters) AS avg_square_meters,
           sum(d.total_usage) AS total_usage, avg(d.energy_per_sqm) AS avg_energy_per_sqm,
           (SELECT max(r.energy_per_sqm) FROM site_ranked r WHERE r.sitename = d.sitename AND r.pos = ceil(0.95 * r.n)) AS p95_energy_per_sqm
    FROM daily_eff d
    GROUP BY d.sitename
),
monthly_totals AS (
    SELECT month, sum(total_usage) AS total_usage FROM monthly GROUP BY month
),
utility_totals AS (
    SELECT utility, sum(total_usage) AS total FROM monthly GROUP BY utility
),
enriched AS (
    SELECT CAST(r.meterid AS VARCHAR) AS meterid, CAST(r.siteid AS VARCHAR) AS siteid, r.sitename, upper(r.utility) AS utility,
           r.readingtime, r.readingvalue, r.readingunits, r.year, r.month, r.source_file, r.meterlabel,
           r.readingtime AS ts, CAST(r.readingtime AT TIME ZONE 'UTC' AS DATE) AS date,
           date_trunc('hour', r.readingtime AT TIME ZONE 'UTC') AS hour_ts, r.site_name_key,
           b.buildingname, b.formalname, b.alsoknownas, b.grossarea, b.campusname, b.latitude, b.longitude,
           b.building_name_key, b.formal_name_key, b.aka_name_key,
           w.date AS weather_ts, w.temperature_2m, w.relative_humidity_2m, w.apparent_temperature, w.precipitation,
           w.wind_speed_10m, w.cloud_cover, w.latitude AS weather_latitude, w.longitude AS weather_longitude
    FROM (SELECT *, regexp_replace(regexp_replace(replace(lower(trim(sitename)), '&', ' and '), '[^a-z0-9 ]', ' ', 'g'), '\s+', ' ', 'g') AS site_name_key FROM in_period) r
    LEFT JOIN building_index b ON r.site_name_key = b.match_key
    LEFT JOIN weather_hourly w ON date_trunc('hour', w.date AT TIME ZONE 'UTC') = date_trunc('hour', r.readingtime AT TIME ZONE 'UTC')
),
alert_baselines AS (
    SELECT sitename, utility, avg(readingvalue) AS baseline_value FROM trend_in GROUP BY ALL
),
deliveries AS (
    SELECT * FROM meter_readings UNION ALL BY NAME SELECT * FROM register_readings
),
valid_deliveries AS (
    SELECT *
    FROM deliveries
    WHERE readingtime >= TIMESTAMPTZ '2025-01-01 00:00:00+00'
      AND readingtime < TIMESTAMPTZ '2025-05-01 00:00:00+00'
      AND readingvalue IS NOT NULL AND NOT isnan(readingvalue)
),
settled AS (
    SELECT v.meterid, v.readingtime,
           max(v.readingvalue) FILTER (WHERE v.source_file = l.last_file) AS readingvalue,
           max(l.last_file) AS source_file, count(*) AS n_rows, count(DISTINCT v.readingvalue) > 1 AS corrected,
           max(v.sitename) AS sitename, max(v.utility) AS utility
    FROM valid_deliveries v
    JOIN (SELECT meterid, readingtime, max(source_file) AS last_file FROM valid_deliveries GROUP BY ALL) l
      ON v.meterid = l.meterid AND v.readingtime = l.readingtime
    GROUP BY v.meterid, v.readingtime
),
register_steps AS (
    SELECT s.meterid, s.readingtime, s.readingvalue,
           lag(s.readingtime) OVER w AS previous_readingtime, lag(s.readingvalue) OVER w AS previous_value
    FROM settled s JOIN meter_directory d ON s.meterid = d.meterid
    WHERE d.readingkind = 'register' AND s.readingvalue > 0
    WINDOW w AS (PARTITION BY s.meterid ORDER BY s.readingtime)
),
register_usage AS (
    SELECT meterid, readingtime, previous_readingtime,
           CASE WHEN readingvalue >= previous_value THEN readingvalue - previous_value END AS usage,
           date_diff('microsecond', previous_readingtime, readingtime) / 3600000000.0 AS hours
    FROM register_steps
    WHERE previous_readingtime IS NOT NULL
),
metered_energy AS (
    SELECT u.meterid, u.readingtime, d.buildingname, d.utility,
           u.usage * d.kwh_per_unit AS energy_kwh, u.usage / u.hours * d.kwh_per_unit AS demand_kwh
    FROM (
        SELECT 'interval' AS kind, meterid, readingtime, readingvalue AS usage, 1.0 AS hours FROM settled
        UNION ALL
        SELECT 'register', meterid, readingtime, usage, hours FROM register_usage WHERE usage IS NOT NULL
    ) u
    JOIN meter_directory d ON u.meterid = d.meterid AND u.kind = d.readingkind
    WHERE d.buildingname IS NOT NULL AND d.utility IS NOT NULL AND d.kwh_per_unit IS NOT NULL
),
building_areas AS (
    SELECT buildingname, max(CASE WHEN area > 0 THEN area END) AS square_meters
    FROM (
        SELECT buildingname,
               CASE WHEN regexp_full_match(regexp_replace(grossarea, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                    THEN CAST(regexp_replace(grossarea, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS area
        FROM building_metadata
    )
    GROUP BY buildingname
),
building_energy AS (
    SELECT date_trunc('day', e.readingtime AT TIME ZONE 'UTC') AS day, e.buildingname, e.utility,
           sum(e.energy_kwh) AS energy_kwh, count(DISTINCT e.meterid) AS n_meters, a.square_meters
    FROM metered_energy e LEFT JOIN building_areas a ON e.buildingname = a.buildingname
    GROUP BY ALL
)
