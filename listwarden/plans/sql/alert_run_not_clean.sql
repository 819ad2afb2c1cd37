-- Runs that failed or finished with errors.
WITH src AS (
    SELECT run_id, status AS run_status, try_cast(replace(regexp_replace(trim(started_at), 'Z$', ''), 'T', ' ') AS TIMESTAMP) AS started_at, try_cast(replace(regexp_replace(trim(finished_at), 'Z$', ''), 'T', ' ') AS TIMESTAMP) AS finished_at,
           e.key AS source_key, e.value AS s
    FROM (SELECT *, unnest(map_entries(by_source)) AS e FROM run_reports)
)
SELECT run_id, CAST(NULL AS VARCHAR) AS source_key, 'RUN_NOT_CLEAN' AS alert_type,
       CASE WHEN status = 'FAILED' THEN 'CRITICAL' ELSE 'WARN' END AS severity,
       CAST(NULL AS VARCHAR) AS threshold, status AS value
FROM run_reports WHERE status IN ('FAILED', 'SUCCESS_WITH_ERRORS')
