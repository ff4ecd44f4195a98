WITH runs AS (
    SELECT *, lead(report_id) OVER in_order AS next_id, lead(finished) OVER in_order AS next_finish,
           row_number() OVER in_order AS place,
           row_number() OVER (PARTITION BY site_id, file_name, status = 'failed'
                              ORDER BY finished, report_id) AS place_among_equals
    FROM timed_reports
    WHERE finished IS NOT NULL
    WINDOW in_order AS (PARTITION BY site_id, file_name ORDER BY finished, report_id)
)
SELECT first(report_id ORDER BY place) AS first_report_id, site_id, file_name, count(*) AS failures,
       first(fatal_error.error_type ORDER BY place) AS first_error_type,
       last(next_id ORDER BY place) AS recovery_report_id,
       (last(next_finish ORDER BY place) - min(finished)) // 1000000 AS outage_seconds
FROM runs
WHERE status = 'failed'
GROUP BY site_id, file_name, place - place_among_equals
