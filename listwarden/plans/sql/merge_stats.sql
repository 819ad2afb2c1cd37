-- Seen, inserted, updated and missing per run and source, with run totals.
WITH runs AS (
    SELECT s.run_id, try_cast(replace(regexp_replace(trim(r.started_at), 'Z$', ''), 'T', ' ') AS TIMESTAMP) AS t
    FROM (SELECT DISTINCT run_id FROM staged_rows) s LEFT JOIN run_reports r USING (run_id)
), ranked AS (
    SELECT run_id, t, row_number() OVER (ORDER BY t NULLS FIRST, run_id) AS rk FROM runs
),
keyed AS (
    SELECT *, id_registro AS k0 FROM staged_rows
), latest AS (
    SELECT * FROM (
        SELECT keyed.*, row_number() OVER (PARTITION BY run_id, id_registro ORDER BY load_seq DESC) AS rn FROM keyed
    ) WHERE rn = 1
), v AS (
    SELECT latest.*, ranked.t, ranked.rk,
           lag(hash_contenido) OVER (PARTITION BY id_registro ORDER BY ranked.rk) AS prev_hash,
           min(ranked.rk) OVER (PARTITION BY id_registro) AS first_rk
    FROM latest JOIN ranked USING (run_id)
), vc AS (
    SELECT v.*, (prev_hash IS NOT NULL AND prev_hash <> hash_contenido) AS changed FROM v
),
pairs AS (
    SELECT DISTINCT run_id, rk, fuente FROM vc
), firsts AS (
    SELECT id_registro, any_value(fuente) AS fuente, min(rk) AS first_rk FROM vc GROUP BY id_registro
), missing AS (
    SELECT p.run_id, p.fuente,
           count(f.id_registro) FILTER (WHERE NOT EXISTS (
               SELECT 1 FROM vc x WHERE x.id_registro = f.id_registro AND x.rk = p.rk)) AS missing
    FROM pairs p LEFT JOIN firsts f ON f.fuente = p.fuente AND f.first_rk < p.rk
    GROUP BY p.run_id, p.fuente
),
per AS (
    SELECT c.run_id, c.fuente, count(*) AS seen, count(*) FILTER (WHERE rk = first_rk) AS inserted,
           count(*) FILTER (WHERE changed) AS updated, any_value(m.missing) AS missing
    FROM vc c JOIN missing m USING (run_id, fuente)
    GROUP BY c.run_id, c.fuente
)
SELECT run_id, fuente, seen, inserted, updated, missing FROM per
UNION ALL
SELECT r.run_id, CAST(NULL AS VARCHAR), CAST(coalesce(sum(seen), 0) AS BIGINT), CAST(coalesce(sum(inserted), 0) AS BIGINT),
       CAST(coalesce(sum(updated), 0) AS BIGINT), CAST(coalesce(sum(missing), 0) AS BIGINT)
FROM ranked r LEFT JOIN per USING (run_id) GROUP BY r.run_id
