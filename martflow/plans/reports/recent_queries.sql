WITH statements AS (
    SELECT * FROM query_history
    QUALIFY 1 = row_number() OVER (PARTITION BY query_id ORDER BY start_time DESC, origin)
)
SELECT query_id, row_number() OVER (ORDER BY start_time DESC, query_id) AS list_position, origin,
    start_time, end_time, warehouse_name, query_text, compilation_ms, rows_produced
FROM statements
QUALIFY list_position <= 100
