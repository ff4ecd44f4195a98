WITH classes AS (
    SELECT delivery_id, field_name, raw_value,
           CASE WHEN raw_value IS NULL THEN 'null'
                WHEN raw_value = '' THEN 'empty'
                WHEN clean = '' THEN 'blank'
                WHEN error_code IS NOT NULL THEN 'bad'
                WHEN kind = 'id' AND length(rtrim(raw_value, ' ')) > 36 THEN 'bad'
                ELSE 'good'
           END AS class,
           count(*) OVER (PARTITION BY delivery_id, field_name, raw_value) AS frequency
    FROM checked_cells
    WHERE feed = 'warehouses'
)
SELECT delivery_id, field_name,
       count(*) FILTER (class = 'null') AS null_count,
       count(*) FILTER (class = 'empty') AS empty_count,
       count(*) FILTER (class = 'blank') AS blank_count,
       count(*) FILTER (class = 'good') AS good_count,
       count(*) FILTER (class = 'bad') AS bad_count,
       first(raw_value ORDER BY frequency DESC, raw_value) FILTER (class = 'bad') AS top_bad_value
FROM classes
GROUP BY delivery_id, field_name
