SELECT file_id, delivery_id, file_name,
       CASE file_name WHEN 'prod_dop.xml' THEN 'flags'
                      WHEN 'warehouses.xml' THEN 'warehouses'
                      WHEN 'stock_prices.xml' THEN 'stock'
                      ELSE 'unknown'
       END AS feed,
       octet_length(xml_bytes) AS size_bytes, modified_at
FROM feed_files
WHERE ends_with(file_name, '.xml')
