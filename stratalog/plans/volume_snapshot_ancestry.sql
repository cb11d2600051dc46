-- Walk each volume through existing source snapshots and volumes until a link fails or a volume repeats.
WITH RECURSIVE parent AS (
    SELECT v.volume_id, s.volume_id AS parent
    FROM disk_volumes v JOIN disk_snapshots s ON s.snapshot_id = v.snapshot_id
    WHERE v.snapshot_id <> '' AND s.volume_id IN (SELECT volume_id FROM disk_volumes)
), walk(start, cur, depth, path) AS (
    SELECT volume_id, volume_id, 0, [volume_id] FROM disk_volumes
    UNION ALL
    SELECT w.start, p.parent, w.depth + 1, list_append(w.path, p.parent)
    FROM walk w JOIN parent p ON p.volume_id = w.cur
    WHERE NOT list_contains(w.path, p.parent)
)
SELECT start AS volume_id, arg_max(cur, depth) AS root_volume_id, CAST(max(depth) AS INTEGER) AS depth
FROM walk GROUP BY start
