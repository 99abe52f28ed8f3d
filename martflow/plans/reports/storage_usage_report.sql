SELECT database_name, usage_date, database_bytes, recovery_bytes,
    row_number() OVER (ORDER BY usage_date DESC, database_name) AS list_position
FROM storage_usage
