WITH mentions AS (
    SELECT delivery_id, product_key, bool_or(is_valid) AS listed
    FROM accepted_records
    WHERE feed = 'stock'
    GROUP BY ALL
)
SELECT delivery_id, product_id,
       CASE WHEN coalesce(product_key, '') = '' THEN 'no_id'
            WHEN listed IS FALSE THEN 'rejected'
            ELSE 'absent'
       END AS reason,
       (SELECT count(*) FROM shop_product_skus s WHERE s.product_id = p.product_id) AS sku_count,
       (SELECT count(*) FROM shop_product_stocks s WHERE s.product_id = p.product_id) AS stock_rows,
       coalesce((SELECT sum(quantity) FROM shop_product_stocks s WHERE s.product_id = p.product_id),
                0)::DECIMAL(25, 3) AS stock_quantity
FROM (SELECT product_id, lower(rtrim(id_1c, ' ')) AS product_key,
             unnest((SELECT list(DISTINCT delivery_id) FROM mentions)) AS delivery_id
      FROM shop_product) p
LEFT JOIN mentions USING (delivery_id, product_key)
WHERE listed IS NOT TRUE
