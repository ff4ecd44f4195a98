SELECT product_id_1c, stock_id_1c, price, median_price, peer_rows
FROM stored_prices
JOIN (SELECT product_key, count(*) AS peer_rows,
             list(price ORDER BY price)[(count(*) + 1) // 2] AS median_price
      FROM stored_prices WHERE arch = 0 GROUP BY product_key) USING (product_key)
WHERE arch = 0 AND peer_rows >= 3 AND median_price > 0
  AND (price > 5 * median_price OR 5 * price < median_price)
