-- Which (state, vaccine) pairs each profile's top three holds.
WITH ranked AS (
    WITH pairs AS (
    SELECT upper(residence_uf) AS state,
           regexp_extract(vacina_nome, '^(?:COVID-19[\t\n\x0B\f\r ]+)?([^-]+)', 1) AS vaccine
    FROM dose_records
    WHERE residence_uf IS NOT NULL AND vacina_nome IS NOT NULL
), counts AS (
    SELECT state, vaccine, count(*) AS "count" FROM pairs GROUP BY state, vaccine
)
    SELECT state, vaccine, "count", "rank" FROM (
    SELECT state, vaccine, "count",
           CAST(rank() OVER (PARTITION BY state ORDER BY "count" DESC) AS BIGINT) AS "rank"
    FROM counts
) WHERE "rank" <= 3
ORDER BY state, "rank", vaccine
), trimmed AS (
    WITH src AS (
    SELECT upper(residence_uf) AS state,
           regexp_extract(vacina_nome, '^(?:COVID-19[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]+)?([^-]+)', 1) AS raw
    FROM dose_records
    WHERE residence_uf IS NOT NULL AND vacina_nome IS NOT NULL
      AND residence_uf NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
      AND vacina_nome NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
), pairs AS (
    SELECT state, regexp_replace(raw, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]+$', '', 'g') AS vaccine
    FROM src WHERE raw <> ''
), counts AS (
    SELECT state, vaccine, count(*) AS "count" FROM pairs GROUP BY state, vaccine
)
    SELECT state, vaccine, "count" FROM (
    SELECT state, vaccine, "count",
           row_number() OVER (PARTITION BY state ORDER BY "count" DESC, vaccine) AS pos
    FROM counts
) WHERE pos <= 3
ORDER BY state, "count" DESC, vaccine
), delimited AS (
    WITH src AS (
    SELECT trim(residence_uf, '"') AS s, trim(vacina_nome, '"') AS v
    FROM dose_records
    WHERE residence_uf IS NOT NULL AND vacina_nome IS NOT NULL
), pairs AS (
    SELECT upper(s) AS state,
           regexp_replace(
               split_part(CASE WHEN starts_with(upper(v), 'COVID-19 ') THEN substr(v, 10) ELSE v END, ' - ', 1),
               '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS vaccine
    FROM src WHERE s <> '' AND v <> ''
), counts AS (
    SELECT state, vaccine, count(*) AS "count" FROM pairs GROUP BY state, vaccine
)
    SELECT state, vaccine, "count" FROM (
    SELECT state, vaccine, "count",
           row_number() OVER (PARTITION BY state ORDER BY "count" DESC, vaccine) AS pos
    FROM counts
) WHERE pos <= 3
ORDER BY state, "count" DESC, vaccine
), keys AS (
    SELECT state, vaccine FROM ranked UNION SELECT state, vaccine FROM trimmed
    UNION SELECT state, vaccine FROM delimited
)
SELECT k.state, k.vaccine,
       EXISTS (SELECT 1 FROM ranked x WHERE x.state = k.state AND x.vaccine = k.vaccine) AS in_ranked,
       EXISTS (SELECT 1 FROM trimmed x WHERE x.state = k.state AND x.vaccine = k.vaccine) AS in_trimmed,
       EXISTS (SELECT 1 FROM delimited x WHERE x.state = k.state AND x.vaccine = k.vaccine) AS in_delimited
FROM keys k
