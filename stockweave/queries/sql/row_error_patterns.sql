SELECT file_name,
       trim(regexp_replace(regexp_replace(fault.message, '[0-9]+', '#', 'g'),
                           '[\pZ\t-\r\x85]+', ' ', 'g'), ' ') AS error_pattern,
       count(*) AS error_count, count(DISTINCT report_id) AS report_count,
       count(DISTINCT site_id) AS site_count
FROM (SELECT report_id, site_id, file_name, unnest(row_errors) AS fault FROM timed_reports)
WHERE fault.message IS NOT NULL
GROUP BY ALL
