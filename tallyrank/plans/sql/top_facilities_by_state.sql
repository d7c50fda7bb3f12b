-- Top three facilities per residence state, ties kept.
WITH counts AS (
    SELECT upper(residence_uf) AS state, facility_key, count(*) AS "count"
    FROM dose_records WHERE residence_uf IS NOT NULL
    GROUP BY ALL
)
SELECT state, facility_key, "count", "rank" FROM (
    SELECT *, CAST(rank() OVER (PARTITION BY state ORDER BY "count" DESC) AS BIGINT) AS "rank" FROM counts
) WHERE "rank" <= 3
ORDER BY state, "rank", facility_key
