SELECT warehouse_name, start_time, end_time, warehouse_size, credits_used,
    row_number() OVER (ORDER BY start_time DESC, warehouse_name) AS list_position
FROM warehouse_metering
