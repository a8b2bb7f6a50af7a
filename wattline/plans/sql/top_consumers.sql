SELECT sitename, sum(readingvalue) AS total_consumption, utility, count(*) AS reading_count
FROM enriched WHERE readingvalue IS NOT NULL
GROUP BY sitename, utility
ORDER BY total_consumption DESC, sitename NULLS FIRST, utility NULLS FIRST LIMIT 10
