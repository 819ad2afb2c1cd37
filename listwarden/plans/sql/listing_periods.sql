-- Unbroken series of a source's runs that stage a subject.
WITH runs AS (
    SELECT s.fuente, s.run_id, try_cast(replace(regexp_replace(trim(r.started_at), 'Z$', ''), 'T', ' ') AS TIMESTAMP) AS t
    FROM (SELECT DISTINCT fuente, run_id FROM staged_rows) s LEFT JOIN run_reports r USING (run_id)
), placed AS (
    SELECT *, row_number() OVER w AS place, lead(t) OVER w AS next_t, lead(run_id) OVER w AS next_run
    FROM runs WINDOW w AS (PARTITION BY fuente ORDER BY t NULLS FIRST, run_id)
), subject_runs AS (
    SELECT DISTINCT fuente, origen_id, run_id FROM staged_rows WHERE trim(origen_id) <> ''
), series AS (
    SELECT *, place - row_number() OVER (PARTITION BY fuente, origen_id ORDER BY place) AS series
    FROM subject_runs JOIN placed USING (fuente, run_id)
), periods AS (
    SELECT fuente, origen_id, min(place) AS low, max(place) AS high FROM series GROUP BY fuente, origen_id, series
)
SELECT p.fuente, p.origen_id, a.run_id AS first_run, a.t AS listed_from, b.next_t AS listed_until,
       b.next_run IS NULL AS still_listed, p.high - p.low + 1 AS n_runs,
       (SELECT count(DISTINCT s.hash_contenido) FROM staged_rows s JOIN placed x USING (fuente, run_id)
        WHERE s.fuente = p.fuente AND s.origen_id = p.origen_id AND x.place BETWEEN p.low AND p.high) AS n_versions
FROM periods p JOIN placed a ON a.fuente = p.fuente AND a.place = p.low
JOIN placed b ON b.fuente = p.fuente AND b.place = p.high
