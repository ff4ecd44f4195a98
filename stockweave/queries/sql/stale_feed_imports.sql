SELECT report_id, site_id, file_name, info_update_date,
       (max(exported) OVER in_order - exported) // 1000000 AS seconds_behind
FROM timed_reports
WHERE status <> 'failed' AND products_parsed > 0 AND finished IS NOT NULL AND exported IS NOT NULL
WINDOW in_order AS (PARTITION BY site_id, file_name ORDER BY finished, report_id)
QUALIFY exported < max(exported) OVER in_order
