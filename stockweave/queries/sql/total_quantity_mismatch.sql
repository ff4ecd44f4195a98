SELECT r.line_id, r.delivery_id, r.product_id_1c, r.total_quantity,
       count(e.entry_no) AS entry_count,
       coalesce(sum(e.quantity), 0)::DECIMAL(25, 3) AS entry_sum,
       (r.total_quantity - entry_sum)::DECIMAL(26, 3) AS difference
FROM accepted_records r
LEFT JOIN staged_entries e USING (line_id)
WHERE feed = 'stock' AND is_valid
GROUP BY r.line_id, r.delivery_id, r.product_id_1c, r.total_quantity
HAVING difference <> 0
