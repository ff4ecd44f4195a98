SELECT line_id, delivery_id, product_id_1c, stock_id_1c, edit_date, price, it_rrc,
       change_price_date, load_price_date, arch,
       fault.field AS error_field, fault.code AS error_code
FROM checked_records
WHERE feed = 'warehouses'
