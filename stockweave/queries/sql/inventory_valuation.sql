SELECT w.stock_id, stock_name, count(r.sku_id) AS stock_rows,
       coalesce(sum(r.quantity), 0)::DECIMAL(25, 3) AS on_hand,
       coalesce(sum(r.quantity::DECIMAL(22, 3) * s.price), 0)::DECIMAL(38, 7) AS stock_value,
       count(r.sku_id) - count(s.price) AS unpriced_rows
FROM (SELECT stock_id FROM shop_stock UNION SELECT stock_id FROM shop_product_stocks) w
LEFT JOIN shop_stock n ON n.stock_id = w.stock_id
LEFT JOIN shop_product_stocks r ON r.stock_id = w.stock_id AND r.quantity > 0
LEFT JOIN shop_product_skus s ON s.sku_id = r.sku_id
GROUP BY w.stock_id, stock_name
