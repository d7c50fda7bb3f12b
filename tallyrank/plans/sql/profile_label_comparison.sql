-- What each cleaning profile makes of each distinct raw label.
WITH labels AS (
    SELECT vacina_nome AS raw_label, count(*) AS n FROM dose_records GROUP BY 1
), parts AS (
    SELECT raw_label, n,
           regexp_extract(raw_label, '^(?:COVID-19[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]+)?([^-]+)', 1) AS trim_raw,
           trim(raw_label, '"') AS v
    FROM labels
)
SELECT raw_label,
       regexp_extract(raw_label, '^(?:COVID-19[\t\n\x0B\f\r ]+)?([^-]+)', 1) AS regex_vaccine,
       CASE WHEN raw_label NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') AND trim_raw <> ''
            THEN regexp_replace(trim_raw, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]+$', '', 'g') END AS trimmed_vaccine,
       CASE WHEN v <> '' THEN regexp_replace(
           split_part(CASE WHEN starts_with(upper(v), 'COVID-19 ') THEN substr(v, 10) ELSE v END, ' - ', 1),
           '^[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') END AS delimited_vaccine,
       n
FROM parts
