SELECT line_id, delivery_id,
       try_cast(if(error_code IS NULL, clean, NULL) AS DECIMAL(15, 2)) AS price,
       error_code AS price_error
FROM checked_cells
WHERE feed = 'warehouses' AND field_name = 'price'
