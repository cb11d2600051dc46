-- Seed events for listed objects with no row in the change log, from their latest version.
WITH latest AS (
    SELECT bucketname, key, version, is_delete_marker, last_modified FROM (
        SELECT bucketname, url_decode(key) AS key, version, is_delete_marker, last_modified,
               row_number() OVER (PARTITION BY bucketname, url_decode(key)
                                  ORDER BY coalesce(is_latest, false) DESC, last_modified DESC, version DESC,
                                           is_delete_marker DESC) AS rn
        FROM object_versions)
    WHERE rn = 1
)
SELECT l.bucketname, l.key, l.version,
       CASE WHEN l.is_delete_marker THEN 'Object Deleted' ELSE 'Object Created' END AS eventname,
       date_trunc('second', l.last_modified) AS eventtime, CAST(NULL AS VARCHAR) AS sourceipaddress
FROM latest l
WHERE NOT EXISTS (SELECT 1 FROM object_events e WHERE e.bucketname = l.bucketname AND e.key = l.key)
