-- Staged rows with a sanction date after 2026-07-01.
SELECT run_id, fuente, count(*) FILTER (WHERE (regexp_full_match(substr(fecha_sancion, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND coalesce(try_cast(substr(fecha_sancion, 1, 10) AS DATE) > DATE '2026-07-01', false))) AS n_bad, count(*) FILTER (WHERE (regexp_full_match(substr(fecha_sancion, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND coalesce(try_cast(substr(fecha_sancion, 1, 10) AS DATE) > DATE '2026-07-01', false))) > 0 AS failed
FROM staged_rows GROUP BY run_id, fuente
