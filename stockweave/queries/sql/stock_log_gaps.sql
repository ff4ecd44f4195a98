WITH checks AS (
    SELECT log_id, 'gap' AS problem, sku_id, stock_id,
           lag(after_count) OVER (PARTITION BY sku_id, stock_id ORDER BY logged_at, log_id)
               AS expected,
           coalesce(before_count, 0) AS found
    FROM level_entries
    UNION ALL
    SELECT log_id, 'wrong_diff', sku_id, stock_id,
           after_count - coalesce(before_count, 0), diff_count
    FROM level_entries
)
SELECT * FROM checks WHERE expected IS NOT NULL AND expected IS DISTINCT FROM found
