WITH letters AS (
    SELECT 'ABCDEFGHIJKLMNOPQRSTUVWXYZ' AS capitals, 'abcdefghijklmnopqrstuvwxyz' AS smalls
),
declared AS (
    SELECT run_id, node_id, flatten(list(
        [translate(string_split(parent, '.')[-1], capitals, smalls) FOR parent IN depends_on]
    )) AS names
    FROM hook_calls, letters
    WHERE hook = 'model_start' AND depends_on IS NOT NULL
    GROUP BY run_id, node_id
),
reads AS (
    SELECT query_id, unnest(regexp_extract_all(
        translate(query_text, capitals, smalls),
        '(?:^|[^\pL\p{Nd}_])(?:from|join)[[:space:]]+([\pL\p{Nd}_]+(?:\.[\pL\p{Nd}_]+){2})', 1
    )) AS table_name
    FROM query_history, letters
)
SELECT node_id, table_name, count(DISTINCT run_id) AS run_count
FROM hook_calls JOIN declared USING (run_id, node_id) JOIN reads USING (query_id)
WHERE hook = 'model_end' AND NOT list_contains(names, split_part(table_name, '.', 3))
GROUP BY ALL
