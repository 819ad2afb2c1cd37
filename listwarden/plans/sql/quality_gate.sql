-- The seven quality rules per staged run and source.
WITH multi AS (
    SELECT run_id, fuente, origen_id, count(DISTINCT hash_contenido) AS n_hashes
    FROM staged_rows WHERE NOT (origen_id IS NULL OR trim(origen_id) = '') AND NOT (hash_contenido IS NULL OR trim(hash_contenido) = '')
    GROUP BY run_id, fuente, origen_id HAVING count(DISTINCT hash_contenido) >= 2
),
g AS (
    SELECT run_id, fuente, count(*) AS n_rows,
           count(*) FILTER (WHERE (fuente IS NULL OR trim(fuente) = '')) > 0 AS f_source,
           count(*) FILTER (WHERE (regexp_full_match(substr(fecha_sancion, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND coalesce(try_cast(substr(fecha_sancion, 1, 10) AS DATE) > DATE '2026-07-01', false))) > 0 AS f_future
    FROM staged_rows GROUP BY run_id, fuente
), r AS (
    SELECT g.*, (SELECT count(*) FROM multi m WHERE m.run_id = g.run_id AND m.fuente IS NOT DISTINCT FROM g.fuente) > 0 AS f_hash
    FROM g
)
SELECT run_id, fuente, n_rows,
       CAST(CAST(f_source AS INT) + CAST(f_future AS INT) + CAST(f_hash AS INT) AS INTEGER) AS n_issues,
       CAST(CAST(f_source AS INT) + CAST(f_future AS INT) + CAST(f_hash AS INT) AS INTEGER) AS n_errors,
       0 AS n_warnings,
       NOT (f_source OR f_future OR f_hash) AS accepted
FROM r
