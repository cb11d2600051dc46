-- Available volumes with sorted distinct key=value tags and why their source is missing.
SELECT volume_id, size_gb, create_time, snapshot_id,
       list_sort(list_distinct(list_transform(coalesce(tags, []), lambda t: t.key || '=' || t.value))) AS tags,
       CASE WHEN snapshot_id IS NULL OR snapshot_id = '' THEN 'no_snapshot'
            WHEN snapshot_id NOT IN (SELECT snapshot_id FROM disk_snapshots) THEN 'snapshot_missing' END AS reason,
       (snapshot_id IS NULL OR snapshot_id = '' OR snapshot_id NOT IN (SELECT snapshot_id FROM disk_snapshots))
           AS candidate
FROM disk_volumes WHERE state = 'available'
