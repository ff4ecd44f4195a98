WITH staged AS (
    SELECT * FROM accepted_records WHERE feed = 'warehouses' AND is_valid
), known AS (
    SELECT product_key, warehouse_key, edit_date, delivery_id FROM staged
    UNION ALL
    SELECT product_key, warehouse_key, edit_date, NULL FROM stored_prices
)
SELECT s.line_id, s.delivery_id, s.product_id_1c, s.stock_id_1c, s.price, s.edit_date,
       max(k.edit_date) AS newest_known, max(k.edit_date - s.edit_date)::INTEGER AS days_behind
FROM staged s
JOIN known k USING (product_key, warehouse_key)
WHERE (k.delivery_id IS NULL OR k.delivery_id < s.delivery_id) AND k.edit_date > s.edit_date
GROUP BY ALL
