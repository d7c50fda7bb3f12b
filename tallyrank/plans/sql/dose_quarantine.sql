-- Records the flagship run cannot use or place in a region, with the first reason that holds.
WITH regions(state, region) AS (VALUES
    ('AC', 'Norte'), ('AM', 'Norte'), ('AP', 'Norte'), ('PA', 'Norte'),
    ('RO', 'Norte'), ('RR', 'Norte'), ('TO', 'Norte'),
    ('AL', 'Nordeste'), ('BA', 'Nordeste'), ('CE', 'Nordeste'), ('MA', 'Nordeste'),
    ('PB', 'Nordeste'), ('PE', 'Nordeste'), ('PI', 'Nordeste'), ('RN', 'Nordeste'),
    ('SE', 'Nordeste'),
    ('DF', 'Centro-Oeste'), ('GO', 'Centro-Oeste'), ('MS', 'Centro-Oeste'), ('MT', 'Centro-Oeste'),
    ('ES', 'Sudeste'), ('MG', 'Sudeste'), ('RJ', 'Sudeste'), ('SP', 'Sudeste'),
    ('PR', 'Sul'), ('RS', 'Sul'), ('SC', 'Sul')
)
SELECT record_id, reason FROM (
    SELECT record_id,
           CASE WHEN residence_uf IS NULL THEN 'null_state'
                WHEN vacina_nome IS NULL THEN 'null_label'
                WHEN regexp_extract(vacina_nome, '^(?:COVID-19[\t\n\x0B\f\r ]+)?([^-]+)', 1) = '' THEN 'empty_vaccine'
                WHEN upper(residence_uf) NOT IN (SELECT state FROM regions) THEN 'unmapped_state'
           END AS reason
    FROM dose_records
) WHERE reason IS NOT NULL
