SELECT first_value(product_id_1c) OVER in_order AS product_id_1c,
       first_value(stock_id_1c) OVER in_order AS stock_id_1c,
       edit_date, price, it_rrc, change_price_date, load_price_date, arch,
       NULL::DATE AS change_rrc_date
FROM accepted_records
WHERE feed = 'warehouses' AND is_valid
WINDOW in_order AS (PARTITION BY product_key, warehouse_key ORDER BY delivery_id)
QUALIFY lead(delivery_id) OVER in_order IS NULL
