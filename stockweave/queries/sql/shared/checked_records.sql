-- One row per record of any feed: its first error, or else its typed values.
WITH records AS (
    SELECT feed, line_id, delivery_id,
           first({'entry_no': entry_no, 'field': field_name, 'code': error_code, 'raw': raw_value}
                 ORDER BY entry_no, check_no) FILTER (error_code IS NOT NULL) AS fault,
           max(raw_value) FILTER (entry_no = 0 AND check_no = 1) AS product_id_1c,
           max(raw_value) FILTER (entry_no = 0 AND field_name = 'stock_id_1c') AS stock_id_1c,
           map_from_entries(list((field_name, clean)) FILTER (entry_no = 0)) AS fields
    FROM checked_cells
    GROUP BY feed, line_id, delivery_id
)
SELECT feed, line_id, delivery_id, product_id_1c, stock_id_1c, fault,
       fault IS NULL AS is_valid,
       lower(rtrim(product_id_1c, ' ')) AS product_key,
       lower(rtrim(stock_id_1c, ' ')) AS warehouse_key,
       (lower(good['it_ya']) = 'true')::TINYINT AS it_ya,
       (lower(good['it_rrc']) = 'true')::TINYINT AS it_rrc,
       (lower(good['arch']) = 'true')::TINYINT AS arch,
       try_cast(good['price'] AS DECIMAL(15, 2)) AS price,
       try_cast(good['price'] AS DECIMAL(15, 4)) AS catalog_price,
       try_cast(good['total_quantity'] AS DECIMAL(15, 3)) AS total_quantity,
       try_cast(good['edit_date'][:10] AS DATE) AS edit_date,
       try_cast(good['load_price_date'][:10] AS DATE) AS load_price_date,
       try_cast(good['change_price_date'][:10] AS DATE) AS change_price_date
FROM (SELECT *, CASE WHEN fault IS NULL THEN fields END AS good FROM records)
