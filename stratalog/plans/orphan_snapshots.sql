-- Snapshots whose image is gone or unnamed and that are not backups or copies.
WITH inv AS (SELECT DISTINCT * FROM inventory), lineage AS (
    SELECT s.snapshot_id, s.description, s.start_time, CAST(s.size_gb AS VARCHAR) || 'gb' AS size, s.volume_id,
           s.volume_id IS NOT NULL AND s.volume_id IN (SELECT volume_id FROM disk_volumes) AS volume_exists,
           regexp_extract(coalesce(s.description, ''), '(?m)^Created by CreateImage\((.*?)\) for (ami-[^ \n]*)', 1) AS instance_id,
           regexp_extract(coalesce(s.description, ''), '(?m)^Created by CreateImage\((.*?)\) for (ami-[^ \n]*)', 2) AS image_id
    FROM disk_snapshots s
), flagged AS (
    SELECT l.*,
           CASE WHEN instance_id = '' THEN NULL
                ELSE instance_id IN (SELECT resource_id FROM inv WHERE resource_type = 'instance') END AS instance_exists,
           CASE WHEN image_id = '' THEN NULL
                ELSE image_id IN (SELECT resource_id FROM inv WHERE resource_type = 'image') END AS image_exists
    FROM lineage l
)
SELECT snapshot_id, description, image_id, size FROM flagged WHERE NOT coalesce(image_exists, false) AND NOT contains(lower(coalesce(description, '')), 'backup')
           AND NOT contains(lower(coalesce(description, '')), 'copied')
