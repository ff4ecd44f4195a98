WITH mentions AS (
    SELECT delivery_id, product_key, warehouse_key, bool_or(is_valid) AS listed
    FROM accepted_records
    WHERE feed = 'warehouses' AND product_id_1c <> '' AND stock_id_1c <> ''
    GROUP BY ALL
)
SELECT delivery_id, warehouse_key, count(*) AS stored_rows,
       count(*) FILTER (listed IS NOT TRUE) AS deleted_rows,
       count(*) FILTER (listed IS FALSE) AS deleted_by_reject,
       deleted_rows / stored_rows AS deleted_share
FROM (SELECT *, unnest((SELECT list(DISTINCT delivery_id) FROM mentions)) AS delivery_id
      FROM stored_prices)
LEFT JOIN mentions USING (delivery_id, product_key, warehouse_key)
GROUP BY delivery_id, warehouse_key
