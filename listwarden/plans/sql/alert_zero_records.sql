-- Sources that produced or staged zero records.
WITH src AS (
    SELECT run_id, status AS run_status, try_cast(replace(regexp_replace(trim(started_at), 'Z$', ''), 'T', ' ') AS TIMESTAMP) AS started_at, try_cast(replace(regexp_replace(trim(finished_at), 'Z$', ''), 'T', ' ') AS TIMESTAMP) AS finished_at,
           e.key AS source_key, e.value AS s
    FROM (SELECT *, unnest(map_entries(by_source)) AS e FROM run_reports)
)
SELECT run_id, source_key, 'ZERO_RECORDS' AS alert_type, 'WARN' AS severity, '0' AS threshold, '0' AS value
FROM src WHERE (CASE WHEN regexp_full_match(trim(s.records_out), '[+-]?[0-9]+') THEN try_cast(trim(s.records_out) AS BIGINT) WHEN isfinite(try_cast(trim(s.records_out) AS DOUBLE)) AND try_cast(trim(s.records_out) AS DOUBLE) = floor(try_cast(trim(s.records_out) AS DOUBLE)) THEN CAST(try_cast(trim(s.records_out) AS DOUBLE) AS BIGINT) END) = 0 OR (CASE WHEN regexp_full_match(trim(s.staging_records), '[+-]?[0-9]+') THEN try_cast(trim(s.staging_records) AS BIGINT) WHEN isfinite(try_cast(trim(s.staging_records) AS DOUBLE)) AND try_cast(trim(s.staging_records) AS DOUBLE) = floor(try_cast(trim(s.staging_records) AS DOUBLE)) THEN CAST(try_cast(trim(s.staging_records) AS DOUBLE) AS BIGINT) END) = 0
