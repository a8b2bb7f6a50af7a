SELECT meterid, count(*) AS n_readings,
       greatest(max(gap),
                date_diff('microsecond', TIMESTAMPTZ '2025-01-01 00:00:00+00', min(readingtime)) / 3600000000.0,
                date_diff('microsecond', max(readingtime), TIMESTAMPTZ '2025-05-01 00:00:00+00') / 3600000000.0) AS longest_gap_hours,
       max(run_length) AS longest_stuck_run,
       CASE WHEN median(readingvalue) > 0 THEN max(readingvalue) / median(readingvalue) END AS max_to_median
FROM (
    SELECT *, count(*) OVER (PARTITION BY meterid, run) AS run_length
    FROM (
        SELECT *, sum(CASE WHEN readingvalue = previous THEN 0 ELSE 1 END) OVER (PARTITION BY meterid ORDER BY readingtime) AS run
        FROM (
            SELECT meterid, readingtime, readingvalue, lag(readingvalue) OVER w AS previous,
                   date_diff('microsecond', lag(readingtime) OVER w, readingtime) / 3600000000.0 AS gap
            FROM settled
            WINDOW w AS (PARTITION BY meterid ORDER BY readingtime)
        )
    )
)
GROUP BY meterid
