-- Cleaned pair of every usable record under the delimiter profile.
WITH src AS (
    SELECT record_id, trim(residence_uf, '"') AS s, trim(vacina_nome, '"') AS v
    FROM dose_records
    WHERE residence_uf IS NOT NULL AND vacina_nome IS NOT NULL
)
SELECT record_id, upper(s) AS state,
       regexp_replace(
           split_part(CASE WHEN starts_with(upper(v), 'COVID-19 ') THEN substr(v, 10) ELSE v END, ' - ', 1),
           '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS vaccine
FROM src WHERE s <> '' AND v <> ''
