-- Latest version or marker per listed object: flagged latest first, then newest, then greatest version.
WITH latest AS (
    SELECT bucketname, key, version, is_delete_marker, last_modified FROM (
        SELECT bucketname, url_decode(key) AS key, version, is_delete_marker, last_modified,
               row_number() OVER (PARTITION BY bucketname, url_decode(key)
                                  ORDER BY coalesce(is_latest, false) DESC, last_modified DESC, version DESC,
                                           is_delete_marker DESC) AS rn
        FROM object_versions)
    WHERE rn = 1
)
SELECT * FROM latest
