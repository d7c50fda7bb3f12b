-- The twenty labels with most doses over all states.
WITH pairs AS (
    SELECT upper(residence_uf) AS state,
           regexp_extract(vacina_nome, '^(?:COVID-19[\t\n\x0B\f\r ]+)?([^-]+)', 1) AS vaccine
    FROM dose_records
    WHERE residence_uf IS NOT NULL AND vacina_nome IS NOT NULL
), counts AS (
    SELECT state, vaccine, count(*) AS "count" FROM pairs GROUP BY state, vaccine
)
SELECT vaccine, count(*) AS "count" FROM pairs
GROUP BY vaccine
ORDER BY "count" DESC, vaccine
LIMIT 20
