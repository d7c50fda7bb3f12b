-- Occurrences of each missing-value token in each string column.
WITH cells AS (
    UNPIVOT (SELECT * EXCLUDE (ingested_at) FROM dose_records)
    ON COLUMNS(*) INTO NAME column_name VALUE token
)
SELECT column_name, token, count(*) AS n
FROM cells
WHERE token IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
GROUP BY column_name, token
