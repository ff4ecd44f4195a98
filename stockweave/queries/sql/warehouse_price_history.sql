WITH staged AS (
    SELECT * FROM accepted_records WHERE feed = 'warehouses' AND is_valid
), grid AS (
    SELECT *, unnest((SELECT list(DISTINCT delivery_id) FROM staged)) AS delivery_id
    FROM (SELECT DISTINCT product_key, warehouse_key FROM staged)
), turns AS (
    SELECT product_key, warehouse_key, delivery_id, price, it_rrc, arch,
           concat_ws('/', price, it_rrc, arch) AS state
    FROM grid
    LEFT JOIN staged USING (product_key, warehouse_key, delivery_id)
    QUALIFY state IS DISTINCT FROM
            lag(state) OVER (PARTITION BY product_key, warehouse_key ORDER BY delivery_id)
)
SELECT product_key, warehouse_key, delivery_id AS from_delivery,
       lead(delivery_id) OVER (PARTITION BY product_key, warehouse_key ORDER BY delivery_id)
           AS to_delivery,
       price, it_rrc, arch
FROM turns
QUALIFY price IS NOT NULL
