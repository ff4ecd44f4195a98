SELECT s.sku_id, s.product_id, s.quantity, count(r.sku_id) AS stock_rows,
       coalesce(sum(r.quantity), 0)::DECIMAL(25, 3) AS stock_sum,
       (coalesce(s.quantity, 0) - stock_sum)::DECIMAL(26, 3) AS difference
FROM shop_product_skus s
LEFT JOIN shop_product_stocks r ON r.sku_id = s.sku_id
GROUP BY s.sku_id, s.product_id, s.quantity
HAVING difference <> 0
