"""Expected output schema for each built-in query."""

RESULT_SCHEMAS = {
    "busiest_products_approx": (
        "stock_id bigint, product_id bigint, warehouse_rows bigint, estimated_rows bigint"
    ),
    "case_insensitive_key_join": (
        "delivery_id bigint, line_id bigint, feed_id string, stored_id string, spelled_differently boolean"
    ),
    "catalog_broken_links": "problem string, product_id bigint, sku_id bigint, stock_id bigint",
    "catalog_duplicate_cleanup": (
        "table_name string, action string, product_id bigint, sku_id bigint, stock_id bigint, "
        "new_product_id bigint, new_sku_id bigint, new_stock_id bigint"
    ),
    "catalog_duplicate_ids": (
        "table_name string, id_key string, row_count bigint, spellings bigint, lowest_id bigint, "
        "highest_id bigint"
    ),
    "change_detection": (
        "change_type string, product_id_1c string, stock_id_1c string, edit_date date, price decimal(15,2), "
        "it_rrc tinyint, change_price_date date, load_price_date date, arch tinyint, change_rrc_date date, "
        "changed_columns string"
    ),
    "database_staging_load": (
        "delivery_id bigint, product_id_1c string, stock_id_1c string, edit_date date, price decimal(15,2), "
        "it_rrc tinyint, change_price_date date, load_price_date date, arch tinyint"
    ),
    "default_zero_decimals": (
        "line_id bigint, delivery_id bigint, price decimal(15,4), total_quantity decimal(15,3), "
        "price_error string, total_quantity_error string"
    ),
    "delete_impact_preview": (
        "delivery_id bigint, warehouse_key string, stored_rows bigint, deleted_rows bigint, "
        "deleted_by_reject bigint, deleted_share double"
    ),
    "duplicate_key_check": (
        "staged_set string, delivery_id bigint, product_key string, warehouse_key string, "
        "occurrences bigint, first_line_id bigint, last_line_id bigint"
    ),
    "empty_feed_guard": (
        "delivery_id bigint, file_name string, verdict string, status string, claims_complete boolean"
    ),
    "fatal_feed_faults": (
        "file_name string, delivery_id bigint, fault string, file_id bigint, record_no bigint, "
        "product_key string, warehouse_key string, occurrences bigint, problem string"
    ),
    "feed_field_drift": (
        "delivery_id bigint, file_name string, field_name string, record_count bigint, expected boolean"
    ),
    "feed_headers": "file_id bigint, delete_flag boolean, reset_flag boolean, info_update_date string",
    "feed_key_counts_approx": (
        "delivery_id bigint, record_count bigint, product_count bigint, pair_count bigint, "
        "pairs_so_far bigint"
    ),
    "feed_preflight": (
        "feed string, delivery_id bigint, records_read bigint, products_parsed bigint, rejected bigint, "
        "entries_staged bigint, verdict string, status string"
    ),
    "feed_routing": (
        "file_id bigint, delivery_id bigint, file_name string, feed string, size_bytes bigint, "
        "modified_at timestamp_ntz"
    ),
    "field_quality_profile": (
        "delivery_id bigint, field_name string, null_count bigint, empty_count bigint, blank_count bigint, "
        "good_count bigint, bad_count bigint, top_bad_value string"
    ),
    "file_disposition": (
        "file_id bigint, delivery_id bigint, file_name string, disposition string, destination string"
    ),
    "first_full_load": (
        "product_id_1c string, stock_id_1c string, edit_date date, price decimal(15,2), it_rrc tinyint, "
        "change_price_date date, load_price_date date, arch tinyint, change_rrc_date date"
    ),
    "flags_delete_missing": "delivery_id bigint, id_1c string, old_it_ya tinyint, new_it_ya tinyint",
    "flags_insert_new": "delivery_id bigint, id_1c string, old_it_ya tinyint, new_it_ya tinyint",
    "flags_update_changed": "delivery_id bigint, id_1c string, old_it_ya tinyint, new_it_ya tinyint",
    "import_duration_model": (
        "file_name string, report_count bigint, base_seconds double, seconds_per_record double, "
        "rmse_seconds double"
    ),
    "import_health_daily": (
        "run_date date, file_name string, runs bigint, succeeded bigint, with_errors bigint, failed bigint, "
        "products_parsed bigint, row_error_count bigint, longest_seconds bigint"
    ),
    "import_outages": (
        "first_report_id bigint, site_id bigint, file_name string, failures bigint, "
        "first_error_type string, recovery_report_id bigint, outage_seconds bigint"
    ),
    "import_product_flags": "id_1c string, it_ya tinyint",
    "import_report": (
        "delivery_id bigint, file_name string, status string, info_update_date string, "
        "products_parsed bigint, rejected bigint, first_rejected_record bigint, error_type string"
    ),
    "import_stock_prices": (
        "kind string, product_id bigint, sku_id bigint, stock_id bigint, price decimal(15,4), "
        "quantity decimal(15,3), available tinyint"
    ),
    "import_warehouses": (
        "product_id_1c string, stock_id_1c string, edit_date date, price decimal(15,2), it_rrc tinyint, "
        "change_price_date date, load_price_date date, arch tinyint, change_rrc_date date"
    ),
    "init_tables": "run_no int, table_name string, outcome string, table_rows bigint, backup_rows bigint",
    "inventory_valuation": (
        "stock_id bigint, stock_name string, stock_rows bigint, on_hand decimal(25,3), "
        "stock_value decimal(38,7), unpriced_rows bigint"
    ),
    "month_end_stock": (
        "stock_id bigint, month_start date, skus_known bigint, skus_in_stock bigint, "
        "closing_quantity decimal(25,3)"
    ),
    "parsed_counts": (
        "file_id bigint, delivery_id bigint, file_name string, products_parsed bigint, rejected bigint"
    ),
    "price_quantiles_approx": (
        "delivery_id bigint, warehouse_key string, price_count bigint, p10 decimal(15,2), "
        "p50 decimal(15,2), p90 decimal(15,2), p99 decimal(15,2)"
    ),
    "product_flags_parse": (
        "line_id bigint, delivery_id bigint, id_1c string, it_ya tinyint, error_field string, "
        "error_code string"
    ),
    "product_identity_clusters": "product_id bigint, cluster_id bigint, cluster_size bigint",
    "product_offer_table": (
        "product_id bigint, price decimal(15,4), it_ya tinyint, offer_count bigint, "
        "lowest_offer decimal(15,2), highest_offer decimal(15,2), on_hand decimal(25,3), "
        "warehouses_in_stock bigint"
    ),
    "product_price_update": (
        "delivery_id bigint, product_id bigint, old_price decimal(15,4), new_price decimal(15,4), "
        "old_base_price decimal(15,4), new_base_price decimal(15,4), old_min_price decimal(15,4), "
        "new_min_price decimal(15,4), old_max_price decimal(15,4), new_max_price decimal(15,4), "
        "old_quantity decimal(15,3), new_quantity decimal(15,3)"
    ),
    "product_reset_missing": (
        "delivery_id bigint, product_id bigint, old_price decimal(15,4), new_price decimal(15,4), "
        "old_base_price decimal(15,4), new_base_price decimal(15,4), old_min_price decimal(15,4), "
        "new_min_price decimal(15,4), old_max_price decimal(15,4), new_max_price decimal(15,4), "
        "old_quantity decimal(15,3), new_quantity decimal(15,3)"
    ),
    "product_stock_card": (
        "log_id bigint, product_id bigint, logged_at timestamp_ntz, entry_no bigint, "
        "diff_count decimal(16,3), running_change decimal(26,3)"
    ),
    "record_numbering": "line_id bigint, delivery_id bigint, record_no bigint",
    "rejected_record_repair": (
        "feed string, line_id bigint, delivery_id bigint, entry_no int, field_name string, "
        "error_code string, raw_value string, proposed_value string, rules string, recoverable boolean"
    ),
    "report_retention": (
        "report_id bigint, site_id bigint, file_name string, status string, finished_at string, "
        "products_parsed bigint"
    ),
    "report_timestamps": "report_id bigint, started_at string, finished_at string",
    "required_keys": (
        "line_id bigint, delivery_id bigint, product_id_1c string, stock_id_1c string, "
        "product_id_1c_error string, stock_id_1c_error string"
    ),
    "resent_files": (
        "file_id bigint, delivery_id bigint, file_name string, original_file_id bigint, "
        "original_delivery_id bigint"
    ),
    "reset_impact_preview": (
        "delivery_id bigint, product_id bigint, reason string, sku_count bigint, stock_rows bigint, "
        "stock_quantity decimal(25,3)"
    ),
    "row_error_patterns": (
        "file_name string, error_pattern string, error_count bigint, report_count bigint, site_count bigint"
    ),
    "row_quarantine": (
        "feed string, line_id bigint, delivery_id bigint, record_no bigint, error_field string, "
        "error_code string, raw_value string, message string"
    ),
    "schema_misfits": (
        "feed string, line_id bigint, entry_no int, field_name string, delivery_id bigint, problem string, "
        "raw_value string"
    ),
    "sku_price_update": (
        "delivery_id bigint, sku_id bigint, old_price decimal(15,4), new_price decimal(15,4), "
        "old_primary_price decimal(15,4), new_primary_price decimal(15,4), old_quantity decimal(15,3), "
        "new_quantity decimal(15,3), old_available tinyint, new_available tinyint"
    ),
    "sku_quantity_reconciliation": (
        "sku_id bigint, product_id bigint, quantity decimal(15,3), stock_rows bigint, "
        "stock_sum decimal(25,3), difference decimal(26,3)"
    ),
    "sku_reset_missing": (
        "delivery_id bigint, sku_id bigint, old_price decimal(15,4), new_price decimal(15,4), "
        "old_primary_price decimal(15,4), new_primary_price decimal(15,4), old_quantity decimal(15,3), "
        "new_quantity decimal(15,3), old_available tinyint, new_available tinyint"
    ),
    "snapshot_publish": (
        "delivery_id bigint, file_name string, applied boolean, table_rows bigint, "
        "table_total decimal(25,3)"
    ),
    "snapshot_sync": (
        "product_id_1c string, stock_id_1c string, edit_date date, price decimal(15,2), it_rrc tinyint, "
        "change_price_date date, load_price_date date, arch tinyint, change_rrc_date date"
    ),
    "stale_feed_imports": (
        "report_id bigint, site_id bigint, file_name string, info_update_date string, seconds_behind bigint"
    ),
    "stale_price_overwrites": (
        "line_id bigint, delivery_id bigint, product_id_1c string, stock_id_1c string, price decimal(15,2), "
        "edit_date date, newest_known date, days_behind int"
    ),
    "stock_change_log": (
        "delivery_id bigint, product_id bigint, sku_id bigint, stock_id bigint, stock_name string, "
        "before_count decimal(15,3), after_count decimal(15,3), diff_count decimal(16,3), "
        "entry_type string, description string, logged_at timestamp_ntz"
    ),
    "stock_delete_missing_products": (
        "delivery_id bigint, sku_id bigint, stock_id bigint, old_product_id bigint, new_product_id bigint, "
        "old_quantity decimal(15,3), new_quantity decimal(15,3)"
    ),
    "stock_feed_delta": (
        "delivery_id bigint, product_key string, warehouse_key string, previous_delivery bigint, "
        "change_type string, old_quantity decimal(15,3), new_quantity decimal(15,3)"
    ),
    "stock_items_explode": (
        "line_id bigint, entry_no int, delivery_id bigint, product_id_1c string, stock_id_1c string, "
        "quantity decimal(15,3)"
    ),
    "stock_key_resolution": (
        "delivery_id bigint, sku_id bigint, stock_id bigint, product_id bigint, quantity decimal(15,3)"
    ),
    "stock_log_gaps": (
        "log_id bigint, problem string, sku_id bigint, stock_id bigint, expected decimal(16,3), "
        "found decimal(16,3)"
    ),
    "stock_log_reconciliation": (
        "sku_id bigint, stock_id bigint, last_log_id bigint, logged_quantity decimal(15,3), "
        "stored_quantity decimal(15,3), difference decimal(16,3)"
    ),
    "stock_log_upkeep": (
        "log_id bigint, product_id bigint, sku_id bigint, stock_id bigint, stock_name string, "
        "before_count decimal(15,3), after_count decimal(15,3), diff_count decimal(16,3), "
        "entry_type string, description string, logged_at timestamp_ntz"
    ),
    "stock_log_retention": (
        "log_id bigint, product_id bigint, sku_id bigint, stock_id bigint, stock_name string, "
        "before_count decimal(15,3), after_count decimal(15,3), diff_count decimal(16,3), "
        "entry_type string, description string, logged_at timestamp_ntz"
    ),
    "stock_outflow_forecast": "stock_id bigint, log_date date, actual decimal(26,3), forecast double",
    "stock_price_sync": (
        "kind string, product_id bigint, sku_id bigint, stock_id bigint, price decimal(15,4), "
        "quantity decimal(15,3), available tinyint"
    ),
    "stock_products_parse": (
        "line_id bigint, delivery_id bigint, product_id_1c string, price decimal(15,4), "
        "total_quantity decimal(15,3), error_field string, error_code string"
    ),
    "stock_scoped_delete": (
        "delivery_id bigint, sku_id bigint, stock_id bigint, old_product_id bigint, new_product_id bigint, "
        "old_quantity decimal(15,3), new_quantity decimal(15,3)"
    ),
    "stock_sync_metrics": (
        "delivery_id bigint, products_updated bigint, skus_updated bigint, stocks_upserted bigint, "
        "products_reset bigint, skus_reset bigint, stocks_deleted bigint"
    ),
    "stock_upsert": (
        "delivery_id bigint, sku_id bigint, stock_id bigint, old_product_id bigint, new_product_id bigint, "
        "old_quantity decimal(15,3), new_quantity decimal(15,3)"
    ),
    "stockout_periods": (
        "first_log_id bigint, sku_id bigint, stock_id bigint, started_at timestamp_ntz, "
        "ended_at timestamp_ntz, out_seconds bigint, entry_count bigint"
    ),
    "stockout_risk_model": (
        "sku_id bigint, stock_id bigint, quantity decimal(15,3), ran_out boolean, risk double"
    ),
    "suspicious_import_detection": (
        "report_id bigint, site_id bigint, file_name string, signal string, observed bigint, "
        "usual_low bigint, typical bigint, usual_high bigint, score double"
    ),
    "sync_catalog_products": (
        "product_id bigint, id_1c string, sku_id bigint, price decimal(15,4), base_price decimal(15,4), "
        "min_price decimal(15,4), max_price decimal(15,4), quantity decimal(15,3)"
    ),
    "sync_catalog_skus": (
        "sku_id bigint, product_id bigint, id_1c string, price decimal(15,4), primary_price decimal(15,4), "
        "quantity decimal(15,3), available tinyint"
    ),
    "sync_product_flags": (
        "delivery_id bigint, id_1c string, change_type string, old_it_ya tinyint, new_it_ya tinyint"
    ),
    "sync_stock_levels": "sku_id bigint, stock_id bigint, product_id bigint, quantity decimal(15,3)",
    "sync_warehouses": (
        "delivery_id bigint, db_inserted bigint, db_updated bigint, unchanged bigint, db_deleted bigint, "
        "rows_after bigint"
    ),
    "total_quantity_mismatch": (
        "line_id bigint, delivery_id bigint, product_id_1c string, total_quantity decimal(15,3), "
        "entry_count bigint, entry_sum decimal(25,3), difference decimal(26,3)"
    ),
    "unmatched_feed_ids": (
        "problem string, id_key string, occurrences bigint, first_delivery bigint, last_delivery bigint"
    ),
    "unmatched_id_suggestions": "feed_key string, product_id bigint, catalog_key string",
    "validate_booleans": (
        "line_id bigint, delivery_id bigint, it_rrc tinyint, arch tinyint, it_rrc_error string, "
        "arch_error string"
    ),
    "validate_decimals": "line_id bigint, delivery_id bigint, price decimal(15,2), price_error string",
    "validate_iso_dates": (
        "line_id bigint, delivery_id bigint, edit_date date, load_price_date date, change_price_date date, "
        "edit_date_error string, load_price_date_error string, change_price_date_error string"
    ),
    "warehouse_change_preview": (
        "delivery_id bigint, product_id_1c string, stock_id_1c string, change_type string, "
        "changed_columns string, old_price decimal(15,2), new_price decimal(15,2)"
    ),
    "warehouse_price_history": (
        "product_key string, warehouse_key string, from_delivery bigint, to_delivery bigint, "
        "price decimal(15,2), it_rrc tinyint, arch tinyint"
    ),
    "warehouse_price_outliers": (
        "product_id_1c string, stock_id_1c string, price decimal(15,2), median_price decimal(15,2), "
        "peer_rows bigint"
    ),
    "warehouses_delete_missing": (
        "delivery_id bigint, product_id_1c string, stock_id_1c string, old_edit_date date, "
        "new_edit_date date, old_price decimal(15,2), new_price decimal(15,2), old_it_rrc tinyint, "
        "new_it_rrc tinyint, old_change_price_date date, new_change_price_date date, "
        "old_load_price_date date, new_load_price_date date, old_arch tinyint, new_arch tinyint, "
        "old_change_rrc_date date, new_change_rrc_date date"
    ),
    "warehouses_insert_new": (
        "delivery_id bigint, product_id_1c string, stock_id_1c string, old_edit_date date, "
        "new_edit_date date, old_price decimal(15,2), new_price decimal(15,2), old_it_rrc tinyint, "
        "new_it_rrc tinyint, old_change_price_date date, new_change_price_date date, "
        "old_load_price_date date, new_load_price_date date, old_arch tinyint, new_arch tinyint, "
        "old_change_rrc_date date, new_change_rrc_date date"
    ),
    "warehouses_parse": (
        "line_id bigint, delivery_id bigint, product_id_1c string, stock_id_1c string, edit_date date, "
        "price decimal(15,2), it_rrc tinyint, change_price_date date, load_price_date date, arch tinyint, "
        "error_field string, error_code string"
    ),
    "warehouses_update_changed": (
        "delivery_id bigint, product_id_1c string, stock_id_1c string, old_edit_date date, "
        "new_edit_date date, old_price decimal(15,2), new_price decimal(15,2), old_it_rrc tinyint, "
        "new_it_rrc tinyint, old_change_price_date date, new_change_price_date date, "
        "old_load_price_date date, new_load_price_date date, old_arch tinyint, new_arch tinyint, "
        "old_change_rrc_date date, new_change_rrc_date date"
    ),
    "xml_integrity_check": (
        "file_id bigint, delivery_id bigint, file_name string, well_formed boolean, problem string"
    ),
    "xml_nested_scan": (
        "file_id bigint, record_no bigint, entry_no int, product_id_1c string, price string, "
        "total_quantity string, stock_id_1c string, quantity string"
    ),
    "xml_record_scan": (
        "file_id bigint, record_no bigint, product_id_1c string, stock_id_1c string, price string, "
        "edit_date string, load_price_date string, change_price_date string, it_rrc string, arch string"
    ),
}
