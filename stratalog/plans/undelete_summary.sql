-- Markers and distinct objects per bucket in the undelete plan.
SELECT bucketname, count(*) AS markers, count(DISTINCT key) AS objects
FROM (SELECT DISTINCT v.bucketname, url_decode(v.key) AS key, v.version, v.last_modified
FROM object_versions v JOIN buckets b ON b.name = v.bucketname
WHERE v.is_delete_marker AND b.versioning_status = 'Enabled')
GROUP BY bucketname
