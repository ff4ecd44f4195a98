SELECT feed, line_id, delivery_id, record_no,
       fault.field AS error_field, fault.code AS error_code, fault.raw AS raw_value,
       concat('Record ', record_no, ': ''', fault.field, ''' ',
              CASE fault.code WHEN 'missing_value' THEN 'is missing'
                              WHEN 'invalid_boolean' THEN 'is neither true nor false'
                              WHEN 'invalid_decimal' THEN 'is not a number'
                              ELSE 'is not an ISO date' END,
              ', got ''' || nullif(fault.raw, '') || '''') AS message
FROM (SELECT *, 5 + row_number() OVER (PARTITION BY feed, delivery_id ORDER BY line_id) AS record_no
      FROM checked_records)
WHERE NOT is_valid
