-- The latest ingested version of every record id.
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
