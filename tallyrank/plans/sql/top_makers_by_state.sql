-- Top three makers (folded manufacturer names) per state, ties kept.
WITH counts AS (
    SELECT upper(residence_uf) AS state,
           regexp_replace(regexp_replace(regexp_replace(trim(regexp_replace(translate(upper(manufacturer_name), 'ÁÀÂÃÄÉÈÊËÍÌÎÏÓÒÔÕÖÚÙÛÜÇÑ', 'AAAAAEEEEIIIIOOOOOUUUUCN'), '[^A-Z0-9]+', ' ', 'g')), '( (S A|SA|LTDA|LTD|INC|ME|EIRELI))+$', ''), '\bINST\b', 'INSTITUTO', 'g'), '\bLAB\b', 'LABORATORIO', 'g') AS maker,
           count(*) AS "count"
    FROM dose_records
    WHERE residence_uf IS NOT NULL AND manufacturer_name IS NOT NULL
    GROUP BY 1, 2
)
SELECT state, maker, "count", "rank" FROM (
    SELECT *, CAST(rank() OVER (PARTITION BY state ORDER BY "count" DESC) AS BIGINT) AS "rank" FROM counts
) WHERE "rank" <= 3
ORDER BY state, "rank", maker
