SELECT report_id,
       strftime(make_timestamp(started) + INTERVAL 3 HOUR, '%Y-%m-%dT%H:%M:%S+03:00') AS started_at,
       strftime(make_timestamp(finished) + INTERVAL 3 HOUR, '%Y-%m-%dT%H:%M:%S+03:00')
           AS finished_at
FROM (SELECT report_id FROM import_reports)
JOIN timed_reports USING (report_id)
