-- The staging table after writing every run as a replace of that run.
SELECT run_id, id_registro, fuente, nombres, hash_contenido, fecha_ingesta, origen_id FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, id_registro ORDER BY load_seq DESC) AS rn FROM staged_rows
) WHERE rn = 1
