SELECT line_id, delivery_id,
       5 + row_number() OVER (PARTITION BY delivery_id ORDER BY line_id) AS record_no
FROM warehouse_lines
