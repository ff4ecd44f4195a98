SELECT line_id, delivery_id,
       try_cast(max(good) FILTER (field_name = 'price') AS DECIMAL(15, 4)) AS price,
       try_cast(max(good) FILTER (field_name = 'total_quantity') AS DECIMAL(15, 3))
           AS total_quantity,
       max(error_code) FILTER (field_name = 'price') AS price_error,
       max(error_code) FILTER (field_name = 'total_quantity') AS total_quantity_error
FROM (SELECT *, if(error_code IS NULL, clean, NULL) AS good FROM checked_cells WHERE feed = 'stock')
GROUP BY line_id, delivery_id
