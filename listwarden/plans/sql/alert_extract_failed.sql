-- Sources whose extract failed.
WITH src AS (
    SELECT run_id, status AS run_status, try_cast(replace(regexp_replace(trim(started_at), 'Z$', ''), 'T', ' ') AS TIMESTAMP) AS started_at, try_cast(replace(regexp_replace(trim(finished_at), 'Z$', ''), 'T', ' ') AS TIMESTAMP) AS finished_at,
           e.key AS source_key, e.value AS s
    FROM (SELECT *, unnest(map_entries(by_source)) AS e FROM run_reports)
)
SELECT run_id, source_key, 'SOURCE_EXTRACT_FAILED' AS alert_type, 'CRITICAL' AS severity,
       CAST(NULL AS VARCHAR) AS threshold, 'FAILED' AS value
FROM src WHERE s.status = 'FAILED'
