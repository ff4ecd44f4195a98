-- The key of every staged row and entry.
SELECT feed, if(feed = 'stock', 'stock_products', feed) AS staged_set, delivery_id, line_id,
       product_key, coalesce(warehouse_key, '') AS warehouse_key
FROM checked_records
WHERE is_valid
UNION ALL
SELECT 'stock', 'stock_entries', delivery_id, line_id, product_key, warehouse_key
FROM staged_entries
