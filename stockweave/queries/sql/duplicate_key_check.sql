SELECT staged_set, delivery_id, product_key, warehouse_key, count(*) AS occurrences,
       min(line_id) AS first_line_id, max(line_id) AS last_line_id
FROM staged_keys
GROUP BY ALL
HAVING count(*) > 1
