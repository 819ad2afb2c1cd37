-- Runs whose summed stage times exceed 120 seconds.
WITH src AS (
    SELECT run_id, status AS run_status, try_cast(replace(regexp_replace(trim(started_at), 'Z$', ''), 'T', ' ') AS TIMESTAMP) AS started_at, try_cast(replace(regexp_replace(trim(finished_at), 'Z$', ''), 'T', ' ') AS TIMESTAMP) AS finished_at,
           e.key AS source_key, e.value AS s
    FROM (SELECT *, unnest(map_entries(by_source)) AS e FROM run_reports)
)
SELECT run_id, CAST(NULL AS VARCHAR) AS source_key, 'RUN_DURATION_SPIKE' AS alert_type, 'WARN' AS severity,
       '120.0' AS threshold, CAST(round(total, 4) AS VARCHAR) AS value
FROM (SELECT run_id, coalesce(list_sum(map_values(durations_sec)), 0.0) AS total FROM run_reports)
WHERE total > 120
