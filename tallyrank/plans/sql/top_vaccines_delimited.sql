-- Exactly three vaccine labels per state under the delimiter profile.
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
