-- Each report once, with its three times in microseconds since the epoch.
WITH reports AS (
    SELECT * FROM import_reports QUALIFY row_number() OVER (PARTITION BY report_id) = 1
), parts AS (
    SELECT report_id, moment,
           regexp_extract(written,
               '^[\pZ\t-\r\x85]*(\d{4}-\d\d-\d\d)(?:[T ]((?:[01]\d|2[0-3]):[0-5]\d)'
               || '(:[0-5]\d(?:\.\d+)?)?(Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?)?[\pZ\t-\r\x85]*$',
               ['ymd', 'hm', 's', 'tz']) AS p
    FROM (SELECT report_id, unnest(['exported', 'started', 'finished']) AS moment,
                 unnest([info_update_date, started_at, finished_at]) AS written
          FROM reports)
), instants AS (
    SELECT report_id, moment,
           CASE p.tz WHEN '' THEN '+03:00' WHEN 'Z' THEN '+00:00' ELSE p.tz END AS tz,
           epoch_us(try_cast(p.ymd || ' ' || if(p.hm = '', '00:00', p.hm)
                             || if(p.s = '', ':00', p.s[:10]) AS TIMESTAMP))
           - (tz[:3]::BIGINT * 60 + (tz[1] || tz[5:])::BIGINT) * 60000000 AS micros
    FROM parts
    WHERE p.ymd[:4] <> '0000'
)
SELECT reports.*, exported, started, finished
FROM reports
LEFT JOIN (SELECT report_id,
                  max(micros) FILTER (moment = 'exported') AS exported,
                  max(micros) FILTER (moment = 'started') AS started,
                  max(micros) FILTER (moment = 'finished') AS finished
           FROM instants GROUP BY report_id) USING (report_id)
