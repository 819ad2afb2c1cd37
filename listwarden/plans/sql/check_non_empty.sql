-- Rows per expected source and snapshot day.
WITH expected AS (
    SELECT source_key, snapshot_day
    FROM (VALUES ('OFAC'), ('UN'), ('PACO_FGN')) s(source_key),
         (VALUES ('20260105'), ('20260202'), ('20260302'), ('20260406'), ('20260504'), ('20260601')) d(snapshot_day)
), counted AS (
    SELECT 'OFAC' AS source_key, snapshot_day, count(*) AS n FROM ofac_entities GROUP BY snapshot_day
    UNION ALL SELECT 'UN', snapshot_day, count(*) FROM un_subjects GROUP BY snapshot_day
    UNION ALL SELECT 'PACO_FGN', snapshot_day, count(*) FROM fgn_rows GROUP BY snapshot_day
)
SELECT e.source_key, e.snapshot_day, CAST(coalesce(c.n, 0) AS BIGINT) AS n_rows, coalesce(c.n, 0) = 0 AS failed
FROM expected e LEFT JOIN counted c USING (source_key, snapshot_day)
