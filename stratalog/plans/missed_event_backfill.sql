-- Listed versions and delete markers without an event in the log.
WITH listed AS (
    SELECT DISTINCT bucketname, url_decode(key) AS key, version,
           CASE WHEN is_delete_marker THEN 'Object Deleted' ELSE 'Object Created' END AS eventname,
           date_trunc('second', last_modified) AS eventtime
    FROM object_versions
)
SELECT *, CAST(NULL AS VARCHAR) AS sourceipaddress FROM listed l
WHERE NOT EXISTS (SELECT 1 FROM object_events e
                  WHERE e.bucketname = l.bucketname AND e.key = l.key AND coalesce(e.version, 'null') = l.version
                    AND e.eventname = l.eventname AND (l.version <> 'null' OR e.eventtime = l.eventtime))
