SELECT line_id, delivery_id,
       max(typed) FILTER (field_name = 'edit_date') AS edit_date,
       max(typed) FILTER (field_name = 'load_price_date') AS load_price_date,
       max(typed) FILTER (field_name = 'change_price_date') AS change_price_date,
       max(error_code) FILTER (field_name = 'edit_date') AS edit_date_error,
       max(error_code) FILTER (field_name = 'load_price_date') AS load_price_date_error,
       max(error_code) FILTER (field_name = 'change_price_date') AS change_price_date_error
FROM (SELECT *, try_cast(if(error_code IS NULL, clean[:10], NULL) AS DATE) AS typed
      FROM checked_cells WHERE kind = 'date')
GROUP BY line_id, delivery_id
