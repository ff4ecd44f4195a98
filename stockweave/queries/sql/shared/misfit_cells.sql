-- The staged values that don't fit their column.
SELECT c.feed, c.line_id, c.entry_no, c.field_name, c.delivery_id,
       if(kind = 'id', 'too_long', 'overflow') AS problem, c.raw_value
FROM checked_cells c
JOIN checked_records r USING (feed, line_id)
WHERE (r.is_valid
       OR c.entry_no BETWEEN 1 AND r.fault.entry_no - 1
       OR c.feed = 'stock' AND field_name = 'product_id_1c'
          AND c.line_id IN (SELECT line_id FROM staged_entries))
  AND CASE WHEN kind = 'id' THEN length(rtrim(raw_value, ' ')) > 36
           WHEN kind <> 'number' THEN false
           WHEN c.feed = 'warehouses' THEN try_cast(clean AS DECIMAL(15, 2)) IS NULL
           WHEN field_name = 'price' THEN try_cast(clean AS DECIMAL(15, 4)) IS NULL
           ELSE try_cast(clean AS DECIMAL(15, 3)) IS NULL
      END
