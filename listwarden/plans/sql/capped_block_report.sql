-- Blocks whose list side exceeds the 5,000-record cap.
WITH lst AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY id_registro ORDER BY load_seq DESC) AS rn FROM staged_rows
    ) WHERE rn = 1
), lk AS (
    SELECT id_registro, fuente,
           trim(regexp_replace(upper(coalesce(coalesce(nombres, '') || ' ' || coalesce(apellidos, ''), '')), '[^A-Z0-9]+', ' ', 'g')) AS name_key,
           trim(regexp_replace(upper(coalesce(numero_documento, '')), '[^A-Z0-9]+', ' ', 'g')) AS doc_norm,
           concat_ws(' ', nullif(trim(nombres), ''), nullif(trim(apellidos), '')) AS nombre_lista,
           coalesce(aliases, []) AS aliases
    FROM lst
), pk AS (
    SELECT id_tercero,
           trim(regexp_replace(upper(coalesce(coalesce(nombres, '') || ' ' || coalesce(apellidos, ''), '')), '[^A-Z0-9]+', ' ', 'g')) AS nombre_full,
           trim(regexp_replace(upper(coalesce(numero_documento, '')), '[^A-Z0-9]+', ' ', 'g')) AS doc_norm,
           concat_ws(' ', nullif(trim(nombres), ''), nullif(trim(apellidos), '')) AS nombre_tercero,
           coincidencia
    FROM (
        SELECT *, row_number() OVER (PARTITION BY id_tercero ORDER BY nombres, apellidos, numero_documento) AS rn
        FROM (SELECT DISTINCT * FROM parties)
    ) WHERE rn = 1
), dochit AS (
    SELECT id_tercero, id_registro, fuente, nombre_lista FROM (
        SELECT pk.id_tercero, lk.id_registro, lk.fuente, lk.nombre_lista,
               row_number() OVER (PARTITION BY pk.id_tercero ORDER BY lk.id_registro) AS r
        FROM pk JOIN lk ON pk.doc_norm = lk.doc_norm AND pk.doc_norm <> ''
    ) WHERE r = 1
), blocks AS (
    SELECT id_registro, substr(name_key, 1, 3) AS block,
           count(*) OVER (PARTITION BY substr(name_key, 1, 3)) AS n_block,
           row_number() OVER (PARTITION BY substr(name_key, 1, 3) ORDER BY id_registro) AS r
    FROM lk
), variants AS (
    SELECT id_registro, 0 AS pos, false AS is_alias, name_key, nombre_lista AS raw FROM lk
    UNION ALL
    SELECT id_registro, pos, true, trim(regexp_replace(upper(coalesce(a, '')), '[^A-Z0-9]+', ' ', 'g')), trim(a) FROM (
        SELECT id_registro, unnest(aliases) AS a, generate_subscripts(aliases, 1) AS pos FROM lk
    ) WHERE a IS NOT NULL AND trim(regexp_replace(upper(coalesce(a, '')), '[^A-Z0-9]+', ' ', 'g')) <> ''
), open_parties AS (
    SELECT id_tercero, nombre_full, substr(nombre_full, 1, 3) AS block FROM pk
    WHERE nombre_full <> '' AND id_tercero NOT IN (SELECT id_tercero FROM dochit)
), cand AS (
    SELECT o.id_tercero, o.nombre_full, b.id_registro, b.block
    FROM open_parties o JOIN blocks b ON o.block = b.block AND b.r <= 5000
), scored AS (
    SELECT c.id_tercero, v.id_registro, l.fuente, v.pos, v.raw,
           CASE WHEN length(c.nombre_full) = 0 OR length(v.name_key) = 0 THEN 0.0
                ELSE 1.0 - CAST(levenshtein(c.nombre_full, v.name_key) AS DOUBLE)
                           / CAST(greatest(length(c.nombre_full), length(v.name_key)) AS DOUBLE) END AS score
    FROM cand c JOIN variants v USING (id_registro) JOIN lk l USING (id_registro)
), best AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY id_tercero ORDER BY score DESC, id_registro, pos) AS r FROM scored
    ) WHERE r = 1
), winners AS (
    SELECT pk.id_tercero, pk.nombre_tercero, pk.coincidencia,
           coalesce(d.id_registro, b.id_registro) AS id_registro,
           coalesce(d.fuente, b.fuente) AS fuente,
           CASE WHEN d.id_tercero IS NOT NULL THEN 1.0 ELSE coalesce(b.score, 0.0) END AS score,
           d.id_tercero IS NOT NULL AS doc_hit,
           coalesce(b.pos, 0) > 0 AND d.id_tercero IS NULL AS is_alias,
           coalesce(d.nombre_lista, b.raw) AS nombre_lista
    FROM pk LEFT JOIN dochit d USING (id_tercero) LEFT JOIN best b USING (id_tercero)
), report AS (
    SELECT id_tercero, id_registro, fuente,
           CASE WHEN doc_hit THEN 'EXACTO_DOCUMENTO' WHEN score >= 0.9999 THEN 'EXACTO_NOMBRE'
                WHEN is_alias THEN 'ALIAS' WHEN score >= 0.50 THEN 'FUZZY_NOMBRE' ELSE 'NO_MATCH' END AS tipo_match,
           score AS score_similitud, nombre_tercero, nombre_lista,
           NOT doc_hit AND score >= 0.50 AND score < 0.65 AS requiere_revision
    FROM winners
)
SELECT b.block, b.n_records, b.n_records - 5000 AS n_dropped,
       (SELECT count(DISTINCT id_tercero) FROM open_parties o WHERE o.block = b.block) AS n_parties
FROM (SELECT block, count(*) AS n_records FROM blocks GROUP BY block HAVING count(*) > 5000) b
