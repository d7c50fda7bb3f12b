-- One leader per state, ties to the smaller label.
WITH pairs AS (
    SELECT upper(residence_uf) AS state,
           regexp_extract(vacina_nome, '^(?:COVID-19[\t\n\x0B\f\r ]+)?([^-]+)', 1) AS vaccine
    FROM dose_records
    WHERE residence_uf IS NOT NULL AND vacina_nome IS NOT NULL
), counts AS (
    SELECT state, vaccine, count(*) AS "count" FROM pairs GROUP BY state, vaccine
)
SELECT state, vaccine, "count" FROM (
    SELECT *, row_number() OVER (PARTITION BY state ORDER BY "count" DESC, vaccine) AS pos FROM counts
) WHERE pos = 1
