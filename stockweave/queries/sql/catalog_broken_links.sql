SELECT 'product_without_default_sku' AS problem, product_id, sku_id, NULL::BIGINT AS stock_id
FROM shop_product ANTI JOIN shop_product_skus USING (sku_id)
UNION ALL
SELECT 'sku_without_product', product_id, sku_id, NULL
FROM shop_product_skus ANTI JOIN shop_product USING (product_id)
UNION ALL
SELECT 'stock_without_sku', product_id, sku_id, stock_id
FROM shop_product_stocks ANTI JOIN shop_product_skus USING (sku_id)
UNION ALL
SELECT 'stock_without_product', product_id, sku_id, stock_id
FROM shop_product_stocks ANTI JOIN shop_product USING (product_id)
UNION ALL
SELECT 'stock_without_warehouse', product_id, sku_id, stock_id
FROM shop_product_stocks ANTI JOIN shop_stock USING (stock_id)
UNION ALL
SELECT 'stock_product_differs', r.product_id, sku_id, stock_id
FROM shop_product_stocks r JOIN shop_product_skus s USING (sku_id)
WHERE r.product_id <> s.product_id
