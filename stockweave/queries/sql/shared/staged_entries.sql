-- The complete entries of valid stock records, and those before a record's first bad quantity.
SELECT r.line_id, q.entry_no, r.delivery_id, r.product_id_1c, w.raw_value AS stock_id_1c,
       try_cast(q.clean AS DECIMAL(15, 3)) AS quantity,
       r.product_key, lower(rtrim(w.raw_value, ' ')) AS warehouse_key
FROM checked_records r
JOIN checked_cells q ON q.feed = r.feed AND q.line_id = r.line_id AND q.field_name = 'quantity'
JOIN checked_cells w ON w.feed = r.feed AND w.line_id = r.line_id AND w.entry_no = q.entry_no
                    AND w.field_name = 'stock_id_1c'
WHERE r.is_valid OR q.entry_no < r.fault.entry_no
