-- Listed objects with no row at all in the change log.
WITH listed AS (
    SELECT bucketname, url_decode(key) AS key, count(*) AS versions, max(last_modified) AS latest_modified
    FROM object_versions GROUP BY bucketname, url_decode(key)
)
SELECT l.* FROM listed l
WHERE NOT EXISTS (SELECT 1 FROM object_events e WHERE e.bucketname = l.bucketname AND e.key = l.key)
