-- Per state of a patient's first dose: patients and the share with at least two doses.
WITH current AS (
SELECT * EXCLUDE (pos) FROM (
    SELECT *, row_number() OVER (
        PARTITION BY record_id
        ORDER BY ingested_at DESC,
                 patient_key NULLS FIRST, patient_age NULLS FIRST, patient_sex NULLS FIRST,
                 patient_race_code NULLS FIRST, residence_uf NULLS FIRST, residence_city NULLS FIRST,
                 residence_city_code NULLS FIRST, facility_key NULLS FIRST, facility_name NULLS FIRST,
                 facility_uf NULLS FIRST, facility_city NULLS FIRST, manufacturer_name NULLS FIRST,
                 vacina_nome NULLS FIRST, vacina_codigo NULLS FIRST, vacina_lote NULLS FIRST,
                 dose_description NULLS FIRST, applied_date NULLS FIRST, source_system NULLS FIRST
    ) AS pos
    FROM dose_records
) WHERE pos = 1
), dated AS (
    SELECT patient_key, record_id, upper(residence_uf) AS state,
           CASE WHEN regexp_full_match(applied_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                     THEN CAST(try_strptime(applied_date, '%Y-%m-%d') AS DATE)
                WHEN regexp_full_match(applied_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                     THEN CAST(try_strptime(applied_date, '%d/%m/%Y') AS DATE)
           END AS applied_on
    FROM current
), ordered AS (
    SELECT state,
           row_number() OVER (PARTITION BY patient_key ORDER BY applied_on, record_id) AS pos,
           count(*) OVER (PARTITION BY patient_key) AS n_doses
    FROM dated
    WHERE applied_on IS NOT NULL
)
SELECT state,
       count(*) AS patients,
       count(*) FILTER (WHERE n_doses >= 2) AS patients_with_second,
       CAST(count(*) FILTER (WHERE n_doses >= 2) AS DOUBLE) * 100 / count(*) AS share_pct
FROM ordered
WHERE pos = 1
GROUP BY state
ORDER BY state
