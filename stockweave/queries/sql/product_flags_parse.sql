SELECT line_id, delivery_id, product_id_1c AS id_1c, it_ya,
       fault.field AS error_field, fault.code AS error_code
FROM checked_records
WHERE feed = 'flags'
