-- Each state's leader and its count under each cleaning profile.
WITH r AS (
    WITH pairs AS (
    SELECT upper(residence_uf) AS state,
           regexp_extract(vacina_nome, '^(?:COVID-19[\t\n\x0B\f\r ]+)?([^-]+)', 1) AS vaccine
    FROM dose_records
    WHERE residence_uf IS NOT NULL AND vacina_nome IS NOT NULL
), counts AS (
    SELECT state, vaccine, count(*) AS "count" FROM pairs GROUP BY state, vaccine
)
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY state ORDER BY "count" DESC, vaccine) AS pos FROM counts) WHERE pos = 1
), t AS (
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
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY state ORDER BY "count" DESC, vaccine) AS pos FROM counts) WHERE pos = 1
), d AS (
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
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY state ORDER BY "count" DESC, vaccine) AS pos FROM counts) WHERE pos = 1
), states AS (
    SELECT state FROM r UNION SELECT state FROM t UNION SELECT state FROM d
)
SELECT s.state,
       r.vaccine AS regex_leader, r."count" AS regex_count,
       t.vaccine AS trimmed_leader, t."count" AS trimmed_count,
       d.vaccine AS delimited_leader, d."count" AS delimited_count
FROM states s
LEFT JOIN r ON r.state = s.state
LEFT JOIN t ON t.state = s.state
LEFT JOIN d ON d.state = s.state
