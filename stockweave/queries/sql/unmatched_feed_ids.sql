WITH used AS (
    SELECT unnest(['no_product', 'no_sku']) AS problem, product_key AS id_key, delivery_id
    FROM accepted_records WHERE feed = 'stock' AND is_valid
    UNION ALL
    SELECT 'no_warehouse', warehouse_key, delivery_id FROM accepted_entries
), known AS (
    SELECT 'no_product' AS problem, lower(rtrim(id_1c, ' ')) AS id_key FROM shop_product
    UNION ALL SELECT 'no_sku', lower(rtrim(id_1c, ' ')) FROM shop_product_skus
    UNION ALL SELECT 'no_warehouse', lower(rtrim(id_1c, ' ')) FROM shop_stock
)
SELECT problem, id_key, count(*) AS occurrences,
       min(delivery_id) AS first_delivery, max(delivery_id) AS last_delivery
FROM used
ANTI JOIN known USING (problem, id_key)
GROUP BY ALL
