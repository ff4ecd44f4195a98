SELECT line_id, delivery_id, product_id_1c, stock_id_1c,
       if(product_id_1c <> '', NULL, 'missing_value') AS product_id_1c_error,
       if(stock_id_1c <> '', NULL, 'missing_value') AS stock_id_1c_error
FROM warehouse_lines
