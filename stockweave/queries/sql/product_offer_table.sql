SELECT product_id, price, it_ya, coalesce(offers, 0) AS offer_count, lowest_offer, highest_offer,
       coalesce(stock, 0)::DECIMAL(25, 3) AS on_hand, coalesce(places, 0) AS warehouses_in_stock
FROM (SELECT product_id, price, lower(rtrim(id_1c, ' ')) AS product_key FROM shop_product)
LEFT JOIN (SELECT lower(rtrim(id_1c, ' ')) AS product_key, max(it_ya) AS it_ya
           FROM product_flags GROUP BY ALL) USING (product_key)
LEFT JOIN (SELECT product_key, count(*) AS offers,
                  min(price) AS lowest_offer, max(price) AS highest_offer
           FROM stored_prices WHERE arch = 0 AND price > 0 GROUP BY ALL) USING (product_key)
LEFT JOIN (SELECT product_id, sum(quantity) AS stock, count(DISTINCT stock_id) AS places
           FROM shop_product_stocks JOIN shop_stock USING (stock_id)
           WHERE quantity > 0 GROUP BY ALL) USING (product_id)
