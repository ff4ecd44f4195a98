WITH runs AS (
    SELECT file_name, products_parsed AS records, (finished - started) / 1e6 AS duration
    FROM timed_reports
    WHERE status <> 'failed' AND products_parsed > 0 AND started <= finished
), fits AS (
    SELECT file_name, regr_intercept(duration, records) AS base_seconds,
           regr_slope(duration, records) AS seconds_per_record
    FROM runs
    GROUP BY file_name
    HAVING count(DISTINCT records) > 1
)
SELECT file_name, count(*) AS report_count, base_seconds, seconds_per_record,
       sqrt(avg(pow(duration - base_seconds - seconds_per_record * records, 2))) AS rmse_seconds
FROM runs
LEFT JOIN fits USING (file_name)
GROUP BY ALL
