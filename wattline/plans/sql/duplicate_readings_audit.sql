, flags AS (
    SELECT *,
           row_number() OVER (PARTITION BY meterid, siteid, sitename, utility, readingtime, readingvalue, readingunits,
                                           year, month, source_file, meterlabel) AS copy_no,
           coalesce(meterid IS NOT NULL AND readingtime IS NOT NULL
                    AND source_file > min(source_file) OVER (PARTITION BY meterid, readingtime), false) AS resent,
           source_file > min(source_file) OVER (PARTITION BY meterid, readingtime, readingvalue) AS same_value,
           coalesce(year * 12 + month < TRY_CAST(regexp_extract(source_file, '(\d{4})-(\d{2})', 1) AS INTEGER) * 12
                                      + TRY_CAST(regexp_extract(source_file, '(\d{4})-(\d{2})', 2) AS INTEGER), false) AS late
    FROM meter_readings
)
SELECT source_file, count(*) AS n_rows,
       count(*) FILTER (WHERE copy_no > 1) AS exact_repeats,
       count(*) FILTER (WHERE resent AND same_value) AS resent_same,
       count(*) FILTER (WHERE resent AND NOT same_value) AS resent_corrected,
       count(*) FILTER (WHERE late) AS late_rows
FROM flags
GROUP BY ROLLUP (source_file)
