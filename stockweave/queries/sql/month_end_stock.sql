WITH months AS (
    SELECT sku_id, stock_id,
           unnest(generate_series(date_trunc('month', min(logged_at))::TIMESTAMP,
                                  (SELECT max(logged_at) FROM level_entries),
                                  INTERVAL 1 MONTH)) AS month_start
    FROM level_entries
    GROUP BY sku_id, stock_id
), levels AS (
    SELECT stock_id, month_start, last(after_count ORDER BY logged_at, log_id) AS closing
    FROM months
    JOIN level_entries USING (sku_id, stock_id)
    WHERE logged_at < month_start + INTERVAL 1 MONTH
    GROUP BY sku_id, stock_id, month_start
)
SELECT stock_id, month_start::DATE AS month_start, count(*) AS skus_known,
       count(*) FILTER (closing > 0) AS skus_in_stock,
       sum(closing)::DECIMAL(25, 3) AS closing_quantity
FROM levels
GROUP BY ALL
