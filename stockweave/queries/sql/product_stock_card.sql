SELECT log_id, product_id, logged_at, row_number() OVER in_order AS entry_no, diff_count,
       (sum(coalesce(diff_count, 0)) OVER in_order)::DECIMAL(26, 3) AS running_change
FROM (SELECT DISTINCT * FROM shop_product_stocks_log)
WHERE product_id IS NOT NULL AND logged_at IS NOT NULL
WINDOW in_order AS (PARTITION BY product_id ORDER BY logged_at, log_id)
