SELECT line_id, entry_no, delivery_id, product_id_1c, stock_id_1c, quantity
FROM staged_entries
