-- Rows without a source per staged run.
SELECT run_id, count(*) FILTER (WHERE (fuente IS NULL OR trim(fuente) = '')) AS n_bad,
       min(load_seq) FILTER (WHERE (fuente IS NULL OR trim(fuente) = '')) AS sample_seq,
       count(*) FILTER (WHERE (fuente IS NULL OR trim(fuente) = '')) > 0 AS failed
FROM staged_rows GROUP BY run_id
