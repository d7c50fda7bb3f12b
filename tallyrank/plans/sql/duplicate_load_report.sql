-- Per feeding system: rows, exact repeats of another row, and record ids sent in more than one version.
WITH distinct_rows AS (
    SELECT *, count(*) AS n FROM dose_records GROUP BY ALL
), per_record AS (
    SELECT source_system, record_id, count(*) AS versions, sum(n) AS n FROM distinct_rows GROUP BY 1, 2
)
SELECT source_system,
       CAST(sum(n) AS BIGINT) AS n_rows,
       CAST(sum(n) - sum(versions) AS BIGINT) AS n_exact_repeats,
       count(*) FILTER (WHERE versions > 1) AS n_resent_records
FROM per_record
GROUP BY source_system
