-- Landed files and bytes per expected source and snapshot day.
WITH files AS (
    SELECT 'PACO_SIRI' AS source, snapshot_day, octet_length(content) AS b FROM siri_archives
    UNION ALL SELECT 'EU', snapshot_day, octet_length(encode(xml)) FROM xml_files
), days AS (SELECT DISTINCT snapshot_day FROM files),
grid AS (SELECT s.source, d.snapshot_day FROM (VALUES ('PACO_SIRI'), ('EU')) s(source), days d),
per AS (SELECT source, snapshot_day, count(*) AS n, sum(b) AS tb FROM files GROUP BY 1, 2)
SELECT g.source, g.snapshot_day, CAST(coalesce(n, 0) AS BIGINT) AS n_files, CAST(coalesce(tb, 0) AS BIGINT) AS total_bytes,
       CASE WHEN coalesce(n, 0) = 0 OR coalesce(tb, 0) = 0 THEN 'FAILED' ELSE 'OK' END AS status
FROM grid g LEFT JOIN per USING (source, snapshot_day)
