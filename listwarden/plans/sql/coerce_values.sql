-- Typed per-source counts of every run report.
WITH src AS (
    SELECT run_id, status AS run_status, try_cast(replace(regexp_replace(trim(started_at), 'Z$', ''), 'T', ' ') AS TIMESTAMP) AS started_at, try_cast(replace(regexp_replace(trim(finished_at), 'Z$', ''), 'T', ' ') AS TIMESTAMP) AS finished_at,
           e.key AS source_key, e.value AS s
    FROM (SELECT *, unnest(map_entries(by_source)) AS e FROM run_reports)
)
SELECT run_id, source_key,
       (CASE WHEN regexp_full_match(trim(s.records_out), '[+-]?[0-9]+') THEN try_cast(trim(s.records_out) AS BIGINT) WHEN isfinite(try_cast(trim(s.records_out) AS DOUBLE)) AND try_cast(trim(s.records_out) AS DOUBLE) = floor(try_cast(trim(s.records_out) AS DOUBLE)) THEN CAST(try_cast(trim(s.records_out) AS DOUBLE) AS BIGINT) END) AS records_out,
       (CASE WHEN regexp_full_match(trim(s.staging_records), '[+-]?[0-9]+') THEN try_cast(trim(s.staging_records) AS BIGINT) WHEN isfinite(try_cast(trim(s.staging_records) AS DOUBLE)) AND try_cast(trim(s.staging_records) AS DOUBLE) = floor(try_cast(trim(s.staging_records) AS DOUBLE)) THEN CAST(try_cast(trim(s.staging_records) AS DOUBLE) AS BIGINT) END) AS staging_records,
       (CASE WHEN regexp_full_match(trim(s.quality_issue_count), '[+-]?[0-9]+') THEN try_cast(trim(s.quality_issue_count) AS BIGINT) WHEN isfinite(try_cast(trim(s.quality_issue_count) AS DOUBLE)) AND try_cast(trim(s.quality_issue_count) AS DOUBLE) = floor(try_cast(trim(s.quality_issue_count) AS DOUBLE)) THEN CAST(try_cast(trim(s.quality_issue_count) AS DOUBLE) AS BIGINT) END) AS quality_issue_count,
       (CASE WHEN regexp_full_match(trim(s.quality_error_count), '[+-]?[0-9]+') THEN try_cast(trim(s.quality_error_count) AS BIGINT) WHEN isfinite(try_cast(trim(s.quality_error_count) AS DOUBLE)) AND try_cast(trim(s.quality_error_count) AS DOUBLE) = floor(try_cast(trim(s.quality_error_count) AS DOUBLE)) THEN CAST(try_cast(trim(s.quality_error_count) AS DOUBLE) AS BIGINT) END) AS quality_error_count,
       (CASE WHEN regexp_full_match(trim(s.quality_warn_count), '[+-]?[0-9]+') THEN try_cast(trim(s.quality_warn_count) AS BIGINT) WHEN isfinite(try_cast(trim(s.quality_warn_count) AS DOUBLE)) AND try_cast(trim(s.quality_warn_count) AS DOUBLE) = floor(try_cast(trim(s.quality_warn_count) AS DOUBLE)) THEN CAST(try_cast(trim(s.quality_warn_count) AS DOUBLE) AS BIGINT) END) AS quality_warn_count,
       (CASE WHEN isfinite(try_cast(trim(s.avg_match_score) AS DOUBLE)) THEN try_cast(trim(s.avg_match_score) AS DOUBLE) END) AS avg_match_score,
       (CASE WHEN isfinite(try_cast(trim(s.match_rate) AS DOUBLE)) THEN try_cast(trim(s.match_rate) AS DOUBLE) END) AS match_rate,
       (CASE WHEN regexp_full_match(trim(s.matches_count), '[+-]?[0-9]+') THEN try_cast(trim(s.matches_count) AS BIGINT) WHEN isfinite(try_cast(trim(s.matches_count) AS DOUBLE)) AND try_cast(trim(s.matches_count) AS DOUBLE) = floor(try_cast(trim(s.matches_count) AS DOUBLE)) THEN CAST(try_cast(trim(s.matches_count) AS DOUBLE) AS BIGINT) END) AS matches_count
FROM src
