-- One row per field of every record and of every complete entry, each checked on its own.
WITH cells AS (
    SELECT 'flags' AS feed, line_id, delivery_id, 0 AS entry_no,
           unnest([1, 2]) AS check_no,
           unnest(['id_1c', 'it_ya']) AS field_name,
           unnest(['id', 'boolean']) AS kind,
           unnest([id_1c, it_ya]) AS raw_value
    FROM flag_lines
    UNION ALL
    SELECT 'warehouses', line_id, delivery_id, 0,
           unnest(range(1, 9)),
           unnest(['product_id_1c', 'stock_id_1c', 'price', 'edit_date', 'load_price_date',
                   'change_price_date', 'it_rrc', 'arch']),
           unnest(['id', 'id', 'number', 'date', 'date', 'date', 'boolean', 'boolean']),
           unnest([product_id_1c, stock_id_1c, price, edit_date, load_price_date,
                   change_price_date, it_rrc, arch])
    FROM warehouse_lines
    UNION ALL
    SELECT 'stock', line_id, delivery_id, 0,
           unnest([1, 2, 3]),
           unnest(['product_id_1c', 'price', 'total_quantity']),
           unnest(['id', 'number', 'number']),
           unnest([product_id_1c, price, total_quantity])
    FROM stock_lines
    UNION ALL
    SELECT 'stock', line_id, delivery_id, entry_no::INTEGER,
           unnest([1, 2]),
           unnest(['stock_id_1c', 'quantity']),
           unnest(['id', 'number']),
           unnest([entry.stock_id_1c, entry.quantity])
    FROM (SELECT line_id, delivery_id, unnest(stocks) AS entry,
                 generate_subscripts(stocks, 1) AS entry_no
          FROM stock_lines)
    WHERE entry.stock_id_1c <> '' AND entry.quantity <> ''
), trimmed AS (
    SELECT *,
           coalesce(raw_value, '') = '' AS missing,
           CASE WHEN feed = 'stock' AND kind = 'number' AND missing THEN '0'
                ELSE regexp_replace(raw_value, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')
           END AS clean
    FROM cells
)
SELECT *,
       CASE WHEN kind IN ('id', 'boolean') AND missing THEN 'missing_value'
            WHEN kind = 'boolean' AND lower(clean) NOT IN ('true', 'false') THEN 'invalid_boolean'
            WHEN kind = 'number' AND clean IS NULL THEN 'missing_value'
            WHEN kind = 'number'
                 AND NOT regexp_full_match(clean, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                THEN 'invalid_decimal'
            WHEN kind = 'date' AND clean <> '' AND NOT (
                    regexp_full_match(clean, '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d'
                        || '(:[0-5]\d(\.\d+)?)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?)?')
                    AND clean[:4] <> '0000' AND try_cast(clean[:10] AS DATE) IS NOT NULL)
                THEN 'invalid_date'
       END AS error_code
FROM trimmed
