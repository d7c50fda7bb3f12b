-- Doses per application month and vaccine under the regex profile.
WITH dated AS (
    SELECT regexp_extract(vacina_nome, '^(?:COVID-19[\t\n\x0B\f\r ]+)?([^-]+)', 1) AS vaccine,
           CASE WHEN regexp_full_match(applied_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                     THEN CAST(try_strptime(applied_date, '%Y-%m-%d') AS DATE)
                WHEN regexp_full_match(applied_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                     THEN CAST(try_strptime(applied_date, '%d/%m/%Y') AS DATE)
           END AS applied_on
    FROM dose_records
    WHERE residence_uf IS NOT NULL AND vacina_nome IS NOT NULL
)
SELECT CAST(date_trunc('month', applied_on) AS DATE) AS month, vaccine, count(*) AS doses
FROM dated
WHERE applied_on IS NOT NULL
GROUP BY 1, 2
ORDER BY 1, 2
