-- Wins per stage and engine over runs with at least two engines.
WITH once AS (
    SELECT run_id, engine, max(read_s) AS r, max(transform_s) AS t, max(aggregate_s) AS a
    FROM run_timings GROUP BY run_id, engine
), long AS (
    SELECT run_id, engine, 'Read' AS stage, coalesce(r, 0.0) AS seconds FROM once
    UNION ALL SELECT run_id, engine, 'Transform', coalesce(t, 0.0) FROM once
    UNION ALL SELECT run_id, engine, 'Aggregate', coalesce(a, 0.0) FROM once
    UNION ALL SELECT run_id, engine, 'Total', coalesce(r, 0.0) + coalesce(t, 0.0) + coalesce(a, 0.0) FROM once
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY run_id, stage
        ORDER BY seconds, CASE engine WHEN 'spark' THEN 0 WHEN 'pandas' THEN 1 ELSE 2 END
    ) AS pos
    FROM long WHERE engine IN ('spark', 'pandas', 'python')
), comparison AS (
    SELECT run_id, stage,
           max(seconds) FILTER (WHERE engine = 'spark') AS spark,
           max(seconds) FILTER (WHERE engine = 'pandas') AS pandas,
           max(seconds) FILTER (WHERE engine = 'python') AS python,
           max(engine) FILTER (WHERE pos = 1) AS winner
    FROM ranked GROUP BY run_id, stage
)
SELECT stage, winner, count(*) AS wins FROM comparison
WHERE (spark IS NOT NULL)::INT + (pandas IS NOT NULL)::INT + (python IS NOT NULL)::INT >= 2
GROUP BY stage, winner
