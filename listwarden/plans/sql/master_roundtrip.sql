-- The nine screening columns of the persisted master.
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
folded AS (
    SELECT id_registro,
           arg_max(struct_pack(fuente := fuente, tipo_sujeto := tipo_sujeto, nombres := nombres, apellidos := apellidos, aliases := aliases, fecha_nacimiento := fecha_nacimiento, nacionalidad := nacionalidad, numero_documento := numero_documento, tipo_sancion := tipo_sancion, fecha_sancion := fecha_sancion, fecha_vencimiento := fecha_vencimiento, activo := activo, fecha_ingesta := fecha_ingesta, origen_id := origen_id, hash_contenido := hash_contenido), rk) AS last,
           arg_max(struct_pack(h := prev_hash, t := t), CASE WHEN changed THEN rk END) AS chg,
           arg_min(t, rk) AS first_seen_at, arg_max(t, rk) AS last_seen_at
    FROM vc GROUP BY id_registro
)
SELECT id_registro, last.fuente AS fuente, last.tipo_sujeto AS tipo_sujeto, last.nombres AS nombres,
       last.apellidos AS apellidos, last.aliases AS aliases, last.numero_documento AS numero_documento,
       last.fecha_nacimiento AS fecha_nacimiento, last.nacionalidad AS nacionalidad
FROM folded
