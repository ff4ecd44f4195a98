WITH staged AS (
    SELECT * FROM accepted_records WHERE feed = 'warehouses' AND is_valid
), kept AS (
    SELECT *, unnest((SELECT list(DISTINCT delivery_id) FROM staged)) AS delivery_id
    FROM stored_prices
)
SELECT delivery_id,
       coalesce(o.product_id_1c, n.product_id_1c) AS product_id_1c,
       coalesce(o.stock_id_1c, n.stock_id_1c) AS stock_id_1c,
       CASE WHEN o.price IS NULL THEN 'insert' WHEN n.price IS NULL THEN 'missing' ELSE 'update' END
           AS change_type,
       CASE WHEN change_type = 'update' THEN concat_ws(',',
           if(o.edit_date IS DISTINCT FROM n.edit_date, 'edit_date', NULL),
           if(o.price <> n.price, 'price', NULL),
           if(o.it_rrc <> n.it_rrc, 'it_rrc', NULL),
           if(o.change_price_date IS DISTINCT FROM n.change_price_date, 'change_price_date', NULL),
           if(o.load_price_date IS DISTINCT FROM n.load_price_date, 'load_price_date', NULL),
           if(o.arch <> n.arch, 'arch', NULL))
       END AS changed_columns,
       o.price AS old_price, n.price AS new_price
FROM kept o
FULL JOIN staged n USING (delivery_id, product_key, warehouse_key)
WHERE changed_columns IS DISTINCT FROM ''
