WITH steps AS (
    SELECT delivery_id, lag(delivery_id) OVER (ORDER BY delivery_id) AS previous_delivery
    FROM delivery_verdicts
    WHERE feed = 'stock' AND verdict = 'accepted'
    QUALIFY previous_delivery IS NOT NULL
), older AS (
    SELECT steps.*, product_key, warehouse_key, quantity AS old_quantity
    FROM steps JOIN staged_entries e ON e.delivery_id = steps.previous_delivery
), newer AS (
    SELECT steps.*, product_key, warehouse_key, quantity AS new_quantity
    FROM steps JOIN staged_entries e ON e.delivery_id = steps.delivery_id
)
SELECT delivery_id, product_key, warehouse_key, previous_delivery,
       CASE WHEN old_quantity IS NULL THEN 'added'
            WHEN new_quantity IS NULL THEN 'removed'
            ELSE 'changed'
       END AS change_type,
       old_quantity, new_quantity
FROM older
FULL JOIN newer USING (delivery_id, previous_delivery, product_key, warehouse_key)
WHERE old_quantity IS DISTINCT FROM new_quantity
