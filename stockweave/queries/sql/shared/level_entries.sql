-- The log entries that tell the level of a SKU in a warehouse, each once.
SELECT DISTINCT *
FROM shop_product_stocks_log
WHERE sku_id IS NOT NULL AND stock_id IS NOT NULL
  AND logged_at IS NOT NULL AND after_count IS NOT NULL
