-- All alerts in time order with per-run counts.
WITH src AS (
    SELECT run_id, status AS run_status, try_cast(replace(regexp_replace(trim(started_at), 'Z$', ''), 'T', ' ') AS TIMESTAMP) AS started_at, try_cast(replace(regexp_replace(trim(finished_at), 'Z$', ''), 'T', ' ') AS TIMESTAMP) AS finished_at,
           e.key AS source_key, e.value AS s
    FROM (SELECT *, unnest(map_entries(by_source)) AS e FROM run_reports)
),
alerts AS (
SELECT * FROM (SELECT run_id, CAST(NULL AS VARCHAR) AS source_key, 'RUN_NOT_CLEAN' AS alert_type,
       CASE WHEN status = 'FAILED' THEN 'CRITICAL' ELSE 'WARN' END AS severity,
       CAST(NULL AS VARCHAR) AS threshold, status AS value
FROM run_reports WHERE status IN ('FAILED', 'SUCCESS_WITH_ERRORS'))
UNION ALL
SELECT * FROM (SELECT run_id, source_key, 'SOURCE_EXTRACT_FAILED' AS alert_type, 'CRITICAL' AS severity,
       CAST(NULL AS VARCHAR) AS threshold, 'FAILED' AS value
FROM src WHERE s.status = 'FAILED')
UNION ALL
SELECT * FROM (SELECT run_id, source_key, 'SOURCE_TRANSFORM_FAILED' AS alert_type,
       CASE WHEN s.transform_status = 'FAILED' THEN 'CRITICAL' ELSE 'WARN' END AS severity,
       CAST(NULL AS VARCHAR) AS threshold, s.transform_status AS value
FROM src WHERE s.transform_status IN ('FAILED', 'FAILED_QUALITY'))
UNION ALL
SELECT * FROM (SELECT run_id, source_key, 'ZERO_RECORDS' AS alert_type, 'WARN' AS severity, '0' AS threshold, '0' AS value
FROM src WHERE (CASE WHEN regexp_full_match(trim(s.records_out), '[+-]?[0-9]+') THEN try_cast(trim(s.records_out) AS BIGINT) WHEN isfinite(try_cast(trim(s.records_out) AS DOUBLE)) AND try_cast(trim(s.records_out) AS DOUBLE) = floor(try_cast(trim(s.records_out) AS DOUBLE)) THEN CAST(try_cast(trim(s.records_out) AS DOUBLE) AS BIGINT) END) = 0 OR (CASE WHEN regexp_full_match(trim(s.staging_records), '[+-]?[0-9]+') THEN try_cast(trim(s.staging_records) AS BIGINT) WHEN isfinite(try_cast(trim(s.staging_records) AS DOUBLE)) AND try_cast(trim(s.staging_records) AS DOUBLE) = floor(try_cast(trim(s.staging_records) AS DOUBLE)) THEN CAST(try_cast(trim(s.staging_records) AS DOUBLE) AS BIGINT) END) = 0)
UNION ALL
SELECT * FROM (SELECT run_id, source_key, 'QUALITY_ERRORS_PRESENT' AS alert_type, 'WARN' AS severity, '0' AS threshold,
       CAST((CASE WHEN regexp_full_match(trim(s.quality_error_count), '[+-]?[0-9]+') THEN try_cast(trim(s.quality_error_count) AS BIGINT) WHEN isfinite(try_cast(trim(s.quality_error_count) AS DOUBLE)) AND try_cast(trim(s.quality_error_count) AS DOUBLE) = floor(try_cast(trim(s.quality_error_count) AS DOUBLE)) THEN CAST(try_cast(trim(s.quality_error_count) AS DOUBLE) AS BIGINT) END) AS VARCHAR) AS value
FROM src WHERE (CASE WHEN regexp_full_match(trim(s.quality_error_count), '[+-]?[0-9]+') THEN try_cast(trim(s.quality_error_count) AS BIGINT) WHEN isfinite(try_cast(trim(s.quality_error_count) AS DOUBLE)) AND try_cast(trim(s.quality_error_count) AS DOUBLE) = floor(try_cast(trim(s.quality_error_count) AS DOUBLE)) THEN CAST(try_cast(trim(s.quality_error_count) AS DOUBLE) AS BIGINT) END) > 0)
UNION ALL
SELECT * FROM (SELECT r.run_id, r.source_key, 'SOURCE_STALE' AS alert_type, 'WARN' AS severity, '2' AS threshold,
       strftime(max(q.finished_at), '%Y-%m-%dT%H:%M:%SZ') AS value
FROM src r
JOIN src q ON q.source_key = r.source_key AND q.started_at < r.started_at
         AND q.run_status <> 'FAILED' AND q.finished_at IS NOT NULL
         AND q.s.status = 'OK' AND q.s.transform_status = 'OK'
GROUP BY r.run_id, r.source_key, r.started_at
HAVING r.started_at - max(q.finished_at) > INTERVAL 48 HOUR)
UNION ALL
SELECT * FROM (SELECT run_id, source_key, 'RECORDS_CHANGE_SPIKE' AS alert_type, 'WARN' AS severity, '0.6' AS threshold,
       CAST(round(abs(curr - prev) / prev, 4) AS VARCHAR) AS value
FROM (
    SELECT r.run_id, r.source_key, (CASE WHEN regexp_full_match(trim(r.s.records_out), '[+-]?[0-9]+') THEN try_cast(trim(r.s.records_out) AS BIGINT) WHEN isfinite(try_cast(trim(r.s.records_out) AS DOUBLE)) AND try_cast(trim(r.s.records_out) AS DOUBLE) = floor(try_cast(trim(r.s.records_out) AS DOUBLE)) THEN CAST(try_cast(trim(r.s.records_out) AS DOUBLE) AS BIGINT) END) AS curr,
           (SELECT (CASE WHEN regexp_full_match(trim(q.s.records_out), '[+-]?[0-9]+') THEN try_cast(trim(q.s.records_out) AS BIGINT) WHEN isfinite(try_cast(trim(q.s.records_out) AS DOUBLE)) AND try_cast(trim(q.s.records_out) AS DOUBLE) = floor(try_cast(trim(q.s.records_out) AS DOUBLE)) THEN CAST(try_cast(trim(q.s.records_out) AS DOUBLE) AS BIGINT) END) FROM src q
            WHERE q.source_key = r.source_key AND q.started_at < r.started_at
              AND q.run_status <> 'FAILED' AND q.finished_at IS NOT NULL AND (CASE WHEN regexp_full_match(trim(q.s.records_out), '[+-]?[0-9]+') THEN try_cast(trim(q.s.records_out) AS BIGINT) WHEN isfinite(try_cast(trim(q.s.records_out) AS DOUBLE)) AND try_cast(trim(q.s.records_out) AS DOUBLE) = floor(try_cast(trim(q.s.records_out) AS DOUBLE)) THEN CAST(try_cast(trim(q.s.records_out) AS DOUBLE) AS BIGINT) END) IS NOT NULL
            ORDER BY q.started_at DESC, q.run_id DESC LIMIT 1) AS prev
    FROM src r
) WHERE curr IS NOT NULL AND prev > 0 AND abs(curr - prev) / prev >= 0.6)
UNION ALL
SELECT * FROM (SELECT run_id, CAST(NULL AS VARCHAR) AS source_key, 'RUN_DURATION_SPIKE' AS alert_type, 'WARN' AS severity,
       '120.0' AS threshold, CAST(round(total, 4) AS VARCHAR) AS value
FROM (SELECT run_id, coalesce(list_sum(map_values(durations_sec)), 0.0) AS total FROM run_reports)
WHERE total > 120)
), feed AS (
    SELECT substr(sha256(run_id || '|' || coalesce(source_key, '') || '|' || alert_type), 1, 12) AS alert_id,
           run_id, source_key, alert_type, severity, 'console' AS channel, threshold, value
    FROM alerts
),
timed AS (
    SELECT f.*, try_cast(replace(regexp_replace(trim(r.started_at), 'Z$', ''), 'T', ' ') AS TIMESTAMP) AS created_at FROM feed f JOIN run_reports r USING (run_id)
)
SELECT row_number() OVER (ORDER BY created_at NULLS FIRST, run_id, alert_type, source_key NULLS FIRST) AS seq,
       alert_id, run_id, source_key, alert_type, severity, created_at,
       count(*) OVER (PARTITION BY run_id) AS n_run_alerts
FROM timed
