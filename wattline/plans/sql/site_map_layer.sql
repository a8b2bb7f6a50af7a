, coords AS (
    SELECT sitename, max({'latitude': latitude, 'longitude': longitude}) AS c
    FROM site_matches WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY sitename
)
SELECT r.sitename, r.utility, c.c.latitude AS latitude, c.c.longitude AS longitude, avg(r.inefficiency_ratio) AS avg_inefficiency_ratio
FROM ratios r LEFT JOIN coords c ON r.sitename = c.sitename
GROUP BY r.sitename, r.utility, c.c.latitude, c.c.longitude
