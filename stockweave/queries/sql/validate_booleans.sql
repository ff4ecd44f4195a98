SELECT line_id, delivery_id,
       max(typed) FILTER (field_name = 'it_rrc') AS it_rrc,
       max(typed) FILTER (field_name = 'arch') AS arch,
       max(error_code) FILTER (field_name = 'it_rrc') AS it_rrc_error,
       max(error_code) FILTER (field_name = 'arch') AS arch_error
FROM (SELECT *, if(error_code IS NULL, lower(clean) = 'true', NULL)::TINYINT AS typed
      FROM checked_cells WHERE feed = 'warehouses')
GROUP BY line_id, delivery_id
