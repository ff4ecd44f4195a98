-- The stored warehouse prices with their folded ids.
SELECT *,
       lower(rtrim(product_id_1c, ' ')) AS product_key,
       lower(rtrim(stock_id_1c, ' ')) AS warehouse_key
FROM warehouse_prices
