-- Noncurrent (not latest) non-marker versions and their bytes per bucket and storage class.
WITH latest AS (
    SELECT bucketname, key, version FROM (
        SELECT bucketname, url_decode(key) AS key, version,
               row_number() OVER (PARTITION BY bucketname, url_decode(key)
                                  ORDER BY coalesce(is_latest, false) DESC, last_modified DESC, version DESC,
                                           is_delete_marker DESC) AS rn
        FROM object_versions)
    WHERE rn = 1
), rows AS (
    SELECT DISTINCT bucketname, url_decode(key) AS key, version, is_latest, is_delete_marker, last_modified,
           size, storage_class
    FROM object_versions WHERE NOT is_delete_marker
)
SELECT r.bucketname, r.storage_class, count(*) AS noncurrent_versions,
       CAST(coalesce(sum(r.size), 0) AS BIGINT) AS noncurrent_bytes
FROM rows r
WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.bucketname = r.bucketname AND l.key = r.key
                  AND l.version = r.version)
GROUP BY r.bucketname, r.storage_class
