SELECT r.delivery_id, r.line_id, r.product_id_1c AS feed_id, f.id_1c AS stored_id,
       feed_id <> stored_id AS spelled_differently
FROM checked_records r
JOIN product_flags f ON lower(rtrim(f.id_1c, ' ')) = r.product_key
WHERE feed = 'flags' AND is_valid
