-- Stage timings in long form, one row per run, engine and stage, total included.
WITH once AS (
    SELECT run_id, engine, max(read_s) AS r, max(transform_s) AS t, max(aggregate_s) AS a
    FROM run_timings GROUP BY run_id, engine
), long AS (
    SELECT run_id, engine, 'Read' AS stage, coalesce(r, 0.0) AS seconds FROM once
    UNION ALL SELECT run_id, engine, 'Transform', coalesce(t, 0.0) FROM once
    UNION ALL SELECT run_id, engine, 'Aggregate', coalesce(a, 0.0) FROM once
    UNION ALL SELECT run_id, engine, 'Total', coalesce(r, 0.0) + coalesce(t, 0.0) + coalesce(a, 0.0) FROM once
)
SELECT run_id, engine, stage, seconds FROM long
