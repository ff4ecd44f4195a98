SELECT (make_timestamp(finished) + INTERVAL 3 HOUR)::DATE AS run_date, file_name, count(*) AS runs,
       count(*) FILTER (status = 'success') AS succeeded,
       count(*) FILTER (status = 'completed_with_errors') AS with_errors,
       count(*) FILTER (status = 'failed') AS failed,
       coalesce(sum(products_parsed), 0)::BIGINT AS products_parsed,
       coalesce(sum(len(row_errors)), 0)::BIGINT AS row_error_count,
       max(finished - started) FILTER (started <= finished) // 1000000 AS longest_seconds
FROM timed_reports
WHERE finished IS NOT NULL
GROUP BY run_date, file_name
