-- Top three vaccine labels per region, ties kept.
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
), region_counts AS (
    SELECT r.region, p.vaccine, count(*) AS "count"
    FROM pairs p JOIN regions r ON p.state = r.state
    GROUP BY r.region, p.vaccine
)
SELECT region, vaccine, "count", "rank" FROM (
    SELECT *, CAST(rank() OVER (PARTITION BY region ORDER BY "count" DESC) AS BIGINT) AS "rank" FROM region_counts
) WHERE "rank" <= 3
ORDER BY region, "rank", vaccine
