-- Per application month, doses that landed more than 30 days after their application day.
WITH dated AS (
    SELECT CASE WHEN regexp_full_match(applied_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                     THEN CAST(try_strptime(applied_date, '%Y-%m-%d') AS DATE)
                WHEN regexp_full_match(applied_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                     THEN CAST(try_strptime(applied_date, '%d/%m/%Y') AS DATE)
           END AS applied_on,
           CAST(ingested_at AS DATE) AS landed_on
    FROM dose_records
)
SELECT CAST(date_trunc('month', applied_on) AS DATE) AS month,
       count(*) AS doses,
       count(*) FILTER (WHERE date_diff('day', applied_on, landed_on) > 30) AS late_doses,
       CAST(count(*) FILTER (WHERE date_diff('day', applied_on, landed_on) > 30) AS DOUBLE) * 100 / count(*) AS late_share_pct
FROM dated
WHERE applied_on IS NOT NULL
GROUP BY 1
ORDER BY 1
