-- Doses of each state while one vaccine led it by doses applied to date, and the leader's share of them.
WITH dated AS (
    SELECT upper(residence_uf) AS state,
           regexp_extract(vacina_nome, '^(?:COVID-19[\t\n\x0B\f\r ]+)?([^-]+)', 1) AS vaccine,
           CASE WHEN regexp_full_match(applied_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                     THEN CAST(try_strptime(applied_date, '%Y-%m-%d') AS DATE)
                WHEN regexp_full_match(applied_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                     THEN CAST(try_strptime(applied_date, '%d/%m/%Y') AS DATE)
           END AS applied_on
    FROM dose_records
    WHERE residence_uf IS NOT NULL AND vacina_nome IS NOT NULL
), daily AS (
    SELECT state, vaccine, applied_on, count(*) AS n FROM dated WHERE applied_on IS NOT NULL GROUP BY ALL
), grid AS (
    SELECT d.state, d.applied_on, v.vaccine, coalesce(c.n, 0) AS n,
           sum(coalesce(c.n, 0)) OVER (PARTITION BY d.state, v.vaccine ORDER BY d.applied_on) AS total
    FROM (SELECT DISTINCT state, applied_on FROM daily) d
    JOIN (SELECT DISTINCT state, vaccine FROM daily) v ON v.state = d.state
    LEFT JOIN daily c ON c.state = d.state AND c.applied_on = d.applied_on AND c.vaccine = v.vaccine
), days AS (
    SELECT state, applied_on, sum(n) AS doses,
           first(vaccine ORDER BY total DESC, vaccine) AS leader,
           first(n ORDER BY total DESC, vaccine) AS leader_doses
    FROM grid GROUP BY state, applied_on
), marked AS (
    SELECT *, leader IS DISTINCT FROM lag(leader) OVER (PARTITION BY state ORDER BY applied_on) AS is_new FROM days
), reigns AS (
    SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY state ORDER BY applied_on) AS reign FROM marked
)
SELECT state, min(applied_on) AS since, leader, CAST(sum(doses) AS BIGINT) AS doses,
       CAST(sum(leader_doses) AS BIGINT) AS leader_doses, 100 * sum(leader_doses) / sum(doses) AS leader_percent
FROM reigns GROUP BY state, reign, leader
