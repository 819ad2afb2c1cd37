-- Records new to the master, with the run that inserted them.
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
)
SELECT run_id, id_registro, fuente, t AS inserted_at FROM vc WHERE rk = first_rk
