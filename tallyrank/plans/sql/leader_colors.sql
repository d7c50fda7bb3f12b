-- Region colour of each of the twenty largest state leaders.
WITH pairs AS (
    SELECT upper(residence_uf) AS state,
           regexp_extract(vacina_nome, '^(?:COVID-19[\t\n\x0B\f\r ]+)?([^-]+)', 1) AS vaccine
    FROM dose_records
    WHERE residence_uf IS NOT NULL AND vacina_nome IS NOT NULL
), counts AS (
    SELECT state, vaccine, count(*) AS "count" FROM pairs GROUP BY state, vaccine
), regions(state, region) AS (VALUES
    ('AC', 'Norte'), ('AM', 'Norte'), ('AP', 'Norte'), ('PA', 'Norte'),
    ('RO', 'Norte'), ('RR', 'Norte'), ('TO', 'Norte'),
    ('AL', 'Nordeste'), ('BA', 'Nordeste'), ('CE', 'Nordeste'), ('MA', 'Nordeste'),
    ('PB', 'Nordeste'), ('PE', 'Nordeste'), ('PI', 'Nordeste'), ('RN', 'Nordeste'),
    ('SE', 'Nordeste'),
    ('DF', 'Centro-Oeste'), ('GO', 'Centro-Oeste'), ('MS', 'Centro-Oeste'), ('MT', 'Centro-Oeste'),
    ('ES', 'Sudeste'), ('MG', 'Sudeste'), ('RJ', 'Sudeste'), ('SP', 'Sudeste'),
    ('PR', 'Sul'), ('RS', 'Sul'), ('SC', 'Sul')
), colors(region, color) AS (VALUES
    ('Sudeste', '#0891B2'), ('Nordeste', '#10B981'), ('Sul', '#8B5CF6'),
    ('Norte', '#F59E0B'), ('Centro-Oeste', '#EC4899')
), leaders AS (
    SELECT state, vaccine, "count" FROM (
        SELECT *, row_number() OVER (PARTITION BY state ORDER BY "count" DESC, vaccine) AS pos FROM counts
    ) WHERE pos = 1
    ORDER BY "count" DESC, state
    LIMIT 20
)
SELECT l.state, r.region, coalesce(c.color, '#94A3B8') AS color
FROM leaders l LEFT JOIN regions r ON l.state = r.state LEFT JOIN colors c ON r.region = c.region
