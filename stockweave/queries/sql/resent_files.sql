SELECT file_id, delivery_id, file_name,
       first_value(file_id) OVER same AS original_file_id,
       first_value(delivery_id) OVER same AS original_delivery_id
FROM feed_files
WHERE octet_length(xml_bytes) > 0
WINDOW same AS (PARTITION BY file_name, xml_bytes ORDER BY delivery_id, file_id)
QUALIFY file_id <> original_file_id
