SELECT *
FROM shop_product_stocks_log
WHERE logged_at IS NULL OR logged_at >= TIMESTAMP '2025-02-01' - INTERVAL 1 YEAR
