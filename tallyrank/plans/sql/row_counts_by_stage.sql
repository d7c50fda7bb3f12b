-- Row counts at each stage of the flagship run.
WITH pairs AS (
    SELECT upper(residence_uf) AS state,
           regexp_extract(vacina_nome, '^(?:COVID-19[\t\n\x0B\f\r ]+)?([^-]+)', 1) AS vaccine
    FROM dose_records
    WHERE residence_uf IS NOT NULL AND vacina_nome IS NOT NULL
), counts AS (
    SELECT state, vaccine, count(*) AS "count" FROM pairs GROUP BY state, vaccine
), ranked AS (
SELECT state, vaccine, "count", "rank" FROM (
    SELECT state, vaccine, "count",
           CAST(rank() OVER (PARTITION BY state ORDER BY "count" DESC) AS BIGINT) AS "rank"
    FROM counts
) WHERE "rank" <= 3
ORDER BY state, "rank", vaccine
)
SELECT 'raw' AS stage, count(*) AS n FROM dose_records
UNION ALL SELECT 'cleaned', count(*) FROM pairs
UNION ALL SELECT 'groups', count(*) FROM counts
UNION ALL SELECT 'result', count(*) FROM ranked
