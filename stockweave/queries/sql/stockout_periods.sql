WITH entries AS (
    SELECT *, lead(logged_at) OVER in_order AS next_time, row_number() OVER in_order AS place,
           row_number() OVER (PARTITION BY sku_id, stock_id, after_count <= 0
                              ORDER BY logged_at, log_id) AS place_among_equals
    FROM level_entries
    WINDOW in_order AS (PARTITION BY sku_id, stock_id ORDER BY logged_at, log_id)
)
SELECT first(log_id ORDER BY place) AS first_log_id, sku_id, stock_id,
       min(logged_at) AS started_at, last(next_time ORDER BY place) AS ended_at,
       (epoch_us(ended_at) - epoch_us(started_at)) // 1000000 AS out_seconds,
       count(*) AS entry_count
FROM entries
WHERE after_count <= 0
GROUP BY sku_id, stock_id, place - place_among_equals
