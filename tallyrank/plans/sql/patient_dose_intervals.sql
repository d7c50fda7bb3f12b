-- Per patient: doses, first and last application day, and the gaps between consecutive doses.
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
    SELECT patient_key, record_id,
           CASE WHEN regexp_full_match(applied_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                     THEN CAST(try_strptime(applied_date, '%Y-%m-%d') AS DATE)
                WHEN regexp_full_match(applied_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                     THEN CAST(try_strptime(applied_date, '%d/%m/%Y') AS DATE)
           END AS applied_on
    FROM current
), gaps AS (
    SELECT patient_key, applied_on,
           date_diff('day', lag(applied_on) OVER (PARTITION BY patient_key ORDER BY applied_on, record_id), applied_on) AS gap
    FROM dated
    WHERE applied_on IS NOT NULL
)
SELECT patient_key,
       count(*) AS n_doses,
       min(applied_on) AS first_applied,
       max(applied_on) AS last_applied,
       CAST(min(gap) AS INTEGER) AS min_gap_days,
       CAST(max(gap) AS INTEGER) AS max_gap_days
FROM gaps
GROUP BY patient_key
