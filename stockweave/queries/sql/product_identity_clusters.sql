WITH RECURSIVE held AS (
    SELECT DISTINCT product_id, lower(rtrim(id_1c, ' ')) AS id_key
    FROM (SELECT product_id, id_1c FROM shop_product
          UNION ALL
          SELECT product_id, id_1c FROM shop_product_skus SEMI JOIN shop_product USING (product_id))
    WHERE id_key <> ''
), reached(product_id, other) AS (
    SELECT product_id, product_id FROM shop_product
    UNION
    SELECT r.product_id, b.product_id
    FROM reached r JOIN held a ON a.product_id = r.other JOIN held b ON b.id_key = a.id_key
)
SELECT product_id, min(other) AS cluster_id, count(*) AS cluster_size
FROM reached
GROUP BY product_id
