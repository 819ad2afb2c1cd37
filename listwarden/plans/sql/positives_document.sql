-- Positive parties with a document and names cut to first tokens.
WITH lst AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY id_registro ORDER BY load_seq DESC) AS rn FROM staged_rows
    ) WHERE rn = 1
), el AS (
    SELECT 'any' AS sample_case, * FROM lst
    UNION ALL SELECT 'doc', * FROM lst WHERE numero_documento IS NOT NULL AND trim(numero_documento) <> ''
    UNION ALL SELECT 'alias', * FROM lst WHERE len(list_filter(coalesce(aliases, []), lambda a: a IS NOT NULL AND trim(a) <> '')) > 0
), drawn AS (
    SELECT * FROM (
        SELECT el.*, CAST(row_number() OVER (PARTITION BY sample_case ORDER BY md5('42|' || sample_case || '|' || id_registro), id_registro) AS INTEGER) AS draw_rank
        FROM el
    ) WHERE draw_rank <= 160
)
SELECT id_registro, nullif(regexp_extract(trim(nombres), '^[^ ]+', 0), '') AS nombres, nullif(regexp_extract(trim(apellidos), '^[^ ]+', 0), '') AS apellidos, numero_documento,
       CASE WHEN numero_documento IS NULL OR numero_documento = '' THEN NULL
            WHEN tipo_sujeto = 'PERSONA_JURIDICA' THEN 'NIT'
            WHEN regexp_matches(numero_documento, '[A-Za-z]') THEN 'PASAPORTE' ELSE 'CC' END AS tipo_documento, 1 AS coincidencia
FROM drawn WHERE sample_case = 'doc'
