-- All usable doses per region with percentages.
WITH regions(state, region) AS (VALUES
    ('AC', 'Norte'), ('AM', 'Norte'), ('AP', 'Norte'), ('PA', 'Norte'),
    ('RO', 'Norte'), ('RR', 'Norte'), ('TO', 'Norte'),
    ('AL', 'Nordeste'), ('BA', 'Nordeste'), ('CE', 'Nordeste'), ('MA', 'Nordeste'),
    ('PB', 'Nordeste'), ('PE', 'Nordeste'), ('PI', 'Nordeste'), ('RN', 'Nordeste'),
    ('SE', 'Nordeste'),
    ('DF', 'Centro-Oeste'), ('GO', 'Centro-Oeste'), ('MS', 'Centro-Oeste'), ('MT', 'Centro-Oeste'),
    ('ES', 'Sudeste'), ('MG', 'Sudeste'), ('RJ', 'Sudeste'), ('SP', 'Sudeste'),
    ('PR', 'Sul'), ('RS', 'Sul'), ('SC', 'Sul')
), regional AS (
    SELECT r.region, count(*) AS "count"
    FROM dose_records d JOIN regions r ON upper(d.residence_uf) = r.state
    WHERE d.residence_uf IS NOT NULL AND d.vacina_nome IS NOT NULL
    GROUP BY r.region
)
SELECT region, "count", CAST("count" AS DOUBLE) * 100 / (SELECT sum("count") FROM regional) AS share_pct
FROM regional
ORDER BY "count" DESC, region
