-- Sources whose last successful load is more than 48 hours older than the run.
WITH src AS (
    SELECT run_id, status AS run_status, try_cast(replace(regexp_replace(trim(started_at), 'Z$', ''), 'T', ' ') AS TIMESTAMP) AS started_at, try_cast(replace(regexp_replace(trim(finished_at), 'Z$', ''), 'T', ' ') AS TIMESTAMP) AS finished_at,
           e.key AS source_key, e.value AS s
    FROM (SELECT *, unnest(map_entries(by_source)) AS e FROM run_reports)
)
SELECT r.run_id, r.source_key, 'SOURCE_STALE' AS alert_type, 'WARN' AS severity, '2' AS threshold,
       strftime(max(q.finished_at), '%Y-%m-%dT%H:%M:%SZ') AS value
FROM src r
JOIN src q ON q.source_key = r.source_key AND q.started_at < r.started_at
         AND q.run_status <> 'FAILED' AND q.finished_at IS NOT NULL
         AND q.s.status = 'OK' AND q.s.transform_status = 'OK'
GROUP BY r.run_id, r.source_key, r.started_at
HAVING r.started_at - max(q.finished_at) > INTERVAL 48 HOUR
