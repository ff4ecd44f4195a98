SELECT sku_id, stock_id, log_id AS last_log_id, after_count AS logged_quantity,
       coalesce(quantity, 0)::DECIMAL(15, 3) AS stored_quantity,
       stored_quantity - after_count AS difference
FROM (SELECT * FROM level_entries
      QUALIFY row_number() OVER (PARTITION BY sku_id, stock_id
                                 ORDER BY logged_at DESC, log_id DESC) = 1)
LEFT JOIN shop_product_stocks USING (sku_id, stock_id)
WHERE difference <> 0
