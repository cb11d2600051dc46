-- Objects whose listing rows are all delete markers.
SELECT bucketname, url_decode(key) AS key, count(DISTINCT coalesce(version, 'null')) AS markers, max(last_modified) AS latest_modified
FROM object_versions
GROUP BY bucketname, url_decode(key)
HAVING count(*) FILTER (WHERE NOT is_delete_marker) = 0
