-- Archives whose content equals the previous snapshot's archive of the same file name.
SELECT archive_id, h AS content_hash,
       coalesce(lag(h) OVER (PARTITION BY name ORDER BY snapshot_day, archive_id) = h, false) AS unchanged
FROM (SELECT archive_id, snapshot_day, regexp_extract(path, '[^/]*$', 0) AS name, sha256(content) AS h FROM siri_archives)
