SELECT r.report_id, r.site_id, r.file_name, r.status, r.finished_at, r.products_parsed
FROM import_reports r
JOIN timed_reports USING (report_id)
WHERE finished > epoch_us(TIMESTAMP '2025-02-01' - INTERVAL 3 HOUR - INTERVAL 24 HOUR)
