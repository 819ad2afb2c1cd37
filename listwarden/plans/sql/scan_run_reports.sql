-- Every run report as typed columns.
SELECT run_id, env,
       try_cast(replace(regexp_replace(trim(started_at), 'Z$', ''), 'T', ' ') AS TIMESTAMP) AS started_at,
       try_cast(replace(regexp_replace(trim(finished_at), 'Z$', ''), 'T', ' ') AS TIMESTAMP) AS finished_at,
       status,
       coalesce(list_sum(map_values(durations_sec)), 0.0) AS total_seconds,
       CAST(coalesce(cardinality(by_source), 0) AS INTEGER) AS n_sources,
       CAST(coalesce(list_sum(list_transform(map_values(errors), lambda e: len(e))), 0) AS INTEGER) AS n_errors,
       merge_stats.seen AS seen
FROM run_reports
