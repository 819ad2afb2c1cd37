-- Derived run status and transform outcome counts per run.
SELECT run_id, status AS reported_status,
       CASE WHEN status = 'FAILED'
                 OR (merge_stats IS NULL AND coalesce(len(list_filter(map_values(by_source), lambda v: v.transform_status = 'OK')), 0) > 0)
            THEN 'FAILED'
            WHEN coalesce(len(list_filter(map_values(errors), lambda e: len(e) > 0)), 0) > 0 THEN 'SUCCESS_WITH_ERRORS'
            ELSE 'SUCCESS' END AS derived_status,
       CAST(coalesce(len(list_filter(map_values(by_source), lambda v: v.transform_status = 'OK')), 0) AS INTEGER) AS n_ok,
       CAST(coalesce(len(list_filter(map_values(by_source), lambda v: v.transform_status IS NULL)), 0) AS INTEGER) AS n_skipped,
       CAST(coalesce(len(list_filter(map_values(by_source), lambda v: v.transform_status = 'FAILED_QUALITY')), 0) AS INTEGER) AS n_failed_quality,
       CAST(coalesce(len(list_filter(map_values(by_source), lambda v: v.transform_status = 'FAILED')), 0) AS INTEGER) AS n_failed
FROM run_reports
