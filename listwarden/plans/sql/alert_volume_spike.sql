-- Sources whose output moved 60 percent or more from the previous eligible run.
WITH src AS (
    SELECT run_id, status AS run_status, try_cast(replace(regexp_replace(trim(started_at), 'Z$', ''), 'T', ' ') AS TIMESTAMP) AS started_at, try_cast(replace(regexp_replace(trim(finished_at), 'Z$', ''), 'T', ' ') AS TIMESTAMP) AS finished_at,
           e.key AS source_key, e.value AS s
    FROM (SELECT *, unnest(map_entries(by_source)) AS e FROM run_reports)
)
SELECT run_id, source_key, 'RECORDS_CHANGE_SPIKE' AS alert_type, 'WARN' AS severity, '0.6' AS threshold,
       CAST(round(abs(curr - prev) / prev, 4) AS VARCHAR) AS value
FROM (
    SELECT r.run_id, r.source_key, (CASE WHEN regexp_full_match(trim(r.s.records_out), '[+-]?[0-9]+') THEN try_cast(trim(r.s.records_out) AS BIGINT) WHEN isfinite(try_cast(trim(r.s.records_out) AS DOUBLE)) AND try_cast(trim(r.s.records_out) AS DOUBLE) = floor(try_cast(trim(r.s.records_out) AS DOUBLE)) THEN CAST(try_cast(trim(r.s.records_out) AS DOUBLE) AS BIGINT) END) AS curr,
           (SELECT (CASE WHEN regexp_full_match(trim(q.s.records_out), '[+-]?[0-9]+') THEN try_cast(trim(q.s.records_out) AS BIGINT) WHEN isfinite(try_cast(trim(q.s.records_out) AS DOUBLE)) AND try_cast(trim(q.s.records_out) AS DOUBLE) = floor(try_cast(trim(q.s.records_out) AS DOUBLE)) THEN CAST(try_cast(trim(q.s.records_out) AS DOUBLE) AS BIGINT) END) FROM src q
            WHERE q.source_key = r.source_key AND q.started_at < r.started_at
              AND q.run_status <> 'FAILED' AND q.finished_at IS NOT NULL AND (CASE WHEN regexp_full_match(trim(q.s.records_out), '[+-]?[0-9]+') THEN try_cast(trim(q.s.records_out) AS BIGINT) WHEN isfinite(try_cast(trim(q.s.records_out) AS DOUBLE)) AND try_cast(trim(q.s.records_out) AS DOUBLE) = floor(try_cast(trim(q.s.records_out) AS DOUBLE)) THEN CAST(try_cast(trim(q.s.records_out) AS DOUBLE) AS BIGINT) END) IS NOT NULL
            ORDER BY q.started_at DESC, q.run_id DESC LIMIT 1) AS prev
    FROM src r
) WHERE curr IS NOT NULL AND prev > 0 AND abs(curr - prev) / prev >= 0.6
