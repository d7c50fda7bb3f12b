-- Usable doses per state with each state's percentage.
WITH per_state AS (
    SELECT upper(residence_uf) AS state, count(*) AS "count"
    FROM dose_records
    WHERE residence_uf IS NOT NULL AND vacina_nome IS NOT NULL
    GROUP BY 1
)
SELECT state, "count", CAST("count" AS DOUBLE) * 100 / (SELECT sum("count") FROM per_state) AS share_pct
FROM per_state
