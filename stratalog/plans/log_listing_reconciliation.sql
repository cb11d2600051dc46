-- Objects whose last logged version is not the one the listing calls the latest.
WITH logged AS (
    SELECT bucketname, key, CASE WHEN eventname = 'Object Created' THEN coalesce(version, 'null') END AS log_version
    FROM object_events WHERE eventname IN ('Object Created', 'Object Deleted')
    QUALIFY row_number() OVER (
        PARTITION BY bucketname, key
        ORDER BY eventtime DESC, length(ltrim(upper(coalesce(sequencer, '')), '0')) DESC,
                 ltrim(upper(coalesce(sequencer, '')), '0') DESC, coalesce(version, 'null') DESC, eventname DESC) = 1
), listed AS (
    SELECT bucketname, url_decode(key) AS key, CASE WHEN NOT is_delete_marker THEN version END AS listing_version
    FROM object_versions
    QUALIFY row_number() OVER (PARTITION BY bucketname, url_decode(key)
                               ORDER BY coalesce(is_latest, false) DESC, last_modified DESC, version DESC,
                                        is_delete_marker DESC) = 1
)
SELECT bucketname, key, log_version, listing_version,
       CASE WHEN listing_version IS NULL THEN 'only_in_log' WHEN log_version IS NULL THEN 'only_in_listing'
            ELSE 'other_version' END AS status
FROM logged FULL JOIN listed USING (bucketname, key)
WHERE log_version IS DISTINCT FROM listing_version
