SELECT table_name, lower(rtrim(id_1c, ' ')) AS id_key, count(*) AS row_count,
       count(DISTINCT id_1c) AS spellings, min(own_key) AS lowest_id, max(own_key) AS highest_id
FROM (SELECT 'shop_product' AS table_name, id_1c, product_id AS own_key FROM shop_product
      UNION ALL SELECT 'shop_product_skus', id_1c, sku_id FROM shop_product_skus
      UNION ALL SELECT 'shop_stock', id_1c, stock_id FROM shop_stock)
WHERE id_key <> ''
GROUP BY ALL
HAVING count(*) > 1
