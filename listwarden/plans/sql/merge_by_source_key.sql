-- The master keyed by (fuente, origen_id or id_registro) after replaying every run.
WITH runs AS (
    SELECT s.run_id, try_cast(replace(regexp_replace(trim(r.started_at), 'Z$', ''), 'T', ' ') AS TIMESTAMP) AS t
    FROM (SELECT DISTINCT run_id FROM staged_rows) s LEFT JOIN run_reports r USING (run_id)
), ranked AS (
    SELECT run_id, t, row_number() OVER (ORDER BY t NULLS FIRST, run_id) AS rk FROM runs
),
keyed AS (
    SELECT *, coalesce(origen_id, id_registro) AS merge_key FROM staged_rows
), latest AS (
    SELECT * FROM (
        SELECT keyed.*, row_number() OVER (PARTITION BY run_id, fuente, merge_key ORDER BY load_seq DESC) AS rn FROM keyed
    ) WHERE rn = 1
), v AS (
    SELECT latest.*, ranked.t, ranked.rk,
           lag(hash_contenido) OVER (PARTITION BY fuente, merge_key ORDER BY ranked.rk) AS prev_hash,
           min(ranked.rk) OVER (PARTITION BY fuente, merge_key) AS first_rk
    FROM latest JOIN ranked USING (run_id)
), vc AS (
    SELECT v.*, (prev_hash IS NOT NULL AND prev_hash <> hash_contenido) AS changed FROM v
),
folded AS (
    SELECT fuente, merge_key,
           arg_max(struct_pack(id_registro := id_registro, hash_contenido := hash_contenido), rk) AS last,
           arg_max(struct_pack(h := prev_hash, t := t), CASE WHEN changed THEN rk END) AS chg,
           arg_min(t, rk) AS first_seen_at, arg_max(t, rk) AS last_seen_at
    FROM vc GROUP BY fuente, merge_key
)
SELECT fuente, merge_key, last.id_registro AS id_registro, last.hash_contenido AS hash_contenido,
       chg.h AS hash_anterior, first_seen_at, last_seen_at, coalesce(chg.t, first_seen_at) AS updated_at
FROM folded
