-- Sources whose transform failed or was rejected on quality.
WITH src AS (
    SELECT run_id, status AS run_status, try_cast(replace(regexp_replace(trim(started_at), 'Z$', ''), 'T', ' ') AS TIMESTAMP) AS started_at, try_cast(replace(regexp_replace(trim(finished_at), 'Z$', ''), 'T', ' ') AS TIMESTAMP) AS finished_at,
           e.key AS source_key, e.value AS s
    FROM (SELECT *, unnest(map_entries(by_source)) AS e FROM run_reports)
)
SELECT run_id, source_key, 'SOURCE_TRANSFORM_FAILED' AS alert_type,
       CASE WHEN s.transform_status = 'FAILED' THEN 'CRITICAL' ELSE 'WARN' END AS severity,
       CAST(NULL AS VARCHAR) AS threshold, s.transform_status AS value
FROM src WHERE s.transform_status IN ('FAILED', 'FAILED_QUALITY')
