-- Staged rows per run and record id, the last load winning.
WITH bad_runs AS (
    SELECT DISTINCT run_id FROM staged_rows
    WHERE id_registro IS NULL OR trim(id_registro) = '' OR hash_contenido IS NULL OR trim(hash_contenido) = ''
)
SELECT run_id, id_registro, fuente, hash_contenido, load_seq FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, id_registro ORDER BY load_seq DESC) AS rn
    FROM staged_rows WHERE run_id NOT IN (SELECT run_id FROM bad_runs)
) WHERE rn = 1
