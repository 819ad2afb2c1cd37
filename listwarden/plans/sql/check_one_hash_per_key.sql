-- Source keys with several content hashes within one staged run.
WITH multi AS (
    SELECT run_id, fuente, origen_id, count(DISTINCT hash_contenido) AS n_hashes
    FROM staged_rows WHERE NOT (origen_id IS NULL OR trim(origen_id) = '') AND NOT (hash_contenido IS NULL OR trim(hash_contenido) = '')
    GROUP BY run_id, fuente, origen_id HAVING count(DISTINCT hash_contenido) >= 2
)
SELECT run_id, fuente, origen_id, n_hashes FROM multi
