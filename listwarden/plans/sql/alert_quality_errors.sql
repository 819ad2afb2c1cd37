-- Sources whose quality checks found errors.
WITH src AS (
    SELECT run_id, status AS run_status, try_cast(replace(regexp_replace(trim(started_at), 'Z$', ''), 'T', ' ') AS TIMESTAMP) AS started_at, try_cast(replace(regexp_replace(trim(finished_at), 'Z$', ''), 'T', ' ') AS TIMESTAMP) AS finished_at,
           e.key AS source_key, e.value AS s
    FROM (SELECT *, unnest(map_entries(by_source)) AS e FROM run_reports)
)
SELECT run_id, source_key, 'QUALITY_ERRORS_PRESENT' AS alert_type, 'WARN' AS severity, '0' AS threshold,
       CAST((CASE WHEN regexp_full_match(trim(s.quality_error_count), '[+-]?[0-9]+') THEN try_cast(trim(s.quality_error_count) AS BIGINT) WHEN isfinite(try_cast(trim(s.quality_error_count) AS DOUBLE)) AND try_cast(trim(s.quality_error_count) AS DOUBLE) = floor(try_cast(trim(s.quality_error_count) AS DOUBLE)) THEN CAST(try_cast(trim(s.quality_error_count) AS DOUBLE) AS BIGINT) END) AS VARCHAR) AS value
FROM src WHERE (CASE WHEN regexp_full_match(trim(s.quality_error_count), '[+-]?[0-9]+') THEN try_cast(trim(s.quality_error_count) AS BIGINT) WHEN isfinite(try_cast(trim(s.quality_error_count) AS DOUBLE)) AND try_cast(trim(s.quality_error_count) AS DOUBLE) = floor(try_cast(trim(s.quality_error_count) AS DOUBLE)) THEN CAST(try_cast(trim(s.quality_error_count) AS DOUBLE) AS BIGINT) END) > 0
