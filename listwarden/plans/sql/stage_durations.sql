-- Stage seconds per run and stage kind.
SELECT run_id, split_part(k, '_', 1) AS stage, round(sum(v), 4) AS seconds, CAST(count(*) AS INTEGER) AS n
FROM (SELECT run_id, unnest(map_keys(durations_sec)) AS k, unnest(map_values(durations_sec)) AS v FROM run_reports)
GROUP BY 1, 2
