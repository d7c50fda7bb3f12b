-- Top three manufacturer names per state as written, ties kept.
WITH counts AS (
    SELECT upper(residence_uf) AS state, manufacturer_name, count(*) AS "count"
    FROM dose_records WHERE residence_uf IS NOT NULL AND manufacturer_name IS NOT NULL
    GROUP BY ALL
)
SELECT state, manufacturer_name, "count", "rank" FROM (
    SELECT *, CAST(rank() OVER (PARTITION BY state ORDER BY "count" DESC) AS BIGINT) AS "rank" FROM counts
) WHERE "rank" <= 3
ORDER BY state, "rank", manufacturer_name
