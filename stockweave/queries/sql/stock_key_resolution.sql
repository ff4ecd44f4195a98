SELECT e.delivery_id, s.sku_id, w.stock_id, p.product_id, e.quantity
FROM accepted_entries e
JOIN shop_product p ON lower(rtrim(p.id_1c, ' ')) = e.product_key
JOIN shop_product_skus s ON lower(rtrim(s.id_1c, ' ')) = e.product_key
JOIN shop_stock w ON lower(rtrim(w.id_1c, ' ')) = e.warehouse_key
