SELECT line_id, delivery_id, product_id_1c, catalog_price AS price, total_quantity,
       fault.field AS error_field, fault.code AS error_code
FROM checked_records
WHERE feed = 'stock'
