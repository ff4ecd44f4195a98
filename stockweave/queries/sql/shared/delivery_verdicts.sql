-- Each delivery's counts and verdict.
SELECT feed, delivery_id, records_read, products_parsed,
       records_read - products_parsed AS rejected,
       coalesce(entries, 0) AS entries_staged,
       CASE WHEN products_parsed = 0 THEN 'empty'
            WHEN misfits > 0 THEN 'misfit'
            WHEN repeats > 0 THEN 'duplicate_key'
            ELSE 'accepted'
       END AS verdict
FROM (SELECT feed, delivery_id, count(*) AS records_read,
             count(*) FILTER (is_valid) AS products_parsed
      FROM checked_records GROUP BY ALL)
LEFT JOIN (SELECT feed, delivery_id, count(*) AS misfits FROM misfit_cells GROUP BY ALL)
    USING (feed, delivery_id)
LEFT JOIN (SELECT feed, delivery_id, count(*) FILTER (staged_set = 'stock_entries') AS entries,
                  count(*) - count(DISTINCT (staged_set, product_key, warehouse_key)) AS repeats
           FROM staged_keys GROUP BY ALL)
    USING (feed, delivery_id)
