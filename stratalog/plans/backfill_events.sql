-- One synthetic event per requested object from its latest listed version.
WITH requested AS (
    SELECT DISTINCT bucketname, url_decode(key) AS key FROM repair_keys
    WHERE bucketname IS NOT NULL AND bucketname <> '' AND key IS NOT NULL AND url_decode(key) <> ''
), latest AS (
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
FROM latest l JOIN requested r ON r.bucketname = l.bucketname AND r.key = l.key
