-- Cleaned pair of every usable record under the regex profile.
SELECT record_id, upper(residence_uf) AS state,
       regexp_extract(vacina_nome, '^(?:COVID-19[\t\n\x0B\f\r ]+)?([^-]+)', 1) AS vaccine
FROM dose_records
WHERE residence_uf IS NOT NULL AND vacina_nome IS NOT NULL
