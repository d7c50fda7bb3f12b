-- Doses per residence state and application day.
WITH days AS (
    SELECT upper(residence_uf) AS state,
           CASE WHEN regexp_full_match(applied_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                     THEN CAST(try_strptime(applied_date, '%Y-%m-%d') AS DATE)
                WHEN regexp_full_match(applied_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                     THEN CAST(try_strptime(applied_date, '%d/%m/%Y') AS DATE)
           END AS applied_on
    FROM dose_records
    WHERE residence_uf IS NOT NULL
)
SELECT state, applied_on, count(*) AS doses FROM days WHERE applied_on IS NOT NULL GROUP BY ALL
