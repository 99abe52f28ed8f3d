WITH parents AS (
    SELECT DISTINCT call_id, run_id, model_name, unnest(depends_on) AS parent,
        generate_subscripts(depends_on, 1) AS place
    FROM hook_calls
    WHERE hook = 'model_start'
)
SELECT call_id, run_id, model_name, 'source_' || place AS source_key,
    CASE WHEN p[1] = 'model' THEN 'ref'
        WHEN p[1] IN ('source', 'seed', 'snapshot', 'test', 'analysis', 'exposure') THEN p[1]
        ELSE 'unknown_' || p[1] END AS source_type,
    if(p[1] = 'source', p[3] || '.' || p[4], p[3]) AS source_name, parent AS source_node_id
FROM (SELECT *, string_split(parent, '.') AS p FROM parents WHERE parent IS NOT NULL)
