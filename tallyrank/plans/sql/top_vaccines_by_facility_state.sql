-- Top three vaccine labels per facility state, ties kept.
WITH pairs AS (
    SELECT upper(facility_uf) AS state,
           regexp_extract(vacina_nome, '^(?:COVID-19[\t\n\x0B\f\r ]+)?([^-]+)', 1) AS vaccine
    FROM dose_records
    WHERE facility_uf IS NOT NULL AND vacina_nome IS NOT NULL
), counts AS (
    SELECT state, vaccine, count(*) AS "count" FROM pairs GROUP BY state, vaccine
)
SELECT state, vaccine, "count", "rank" FROM (
    SELECT state, vaccine, "count",
           CAST(rank() OVER (PARTITION BY state ORDER BY "count" DESC) AS BIGINT) AS "rank"
    FROM counts
) WHERE "rank" <= 3
ORDER BY state, "rank", vaccine
