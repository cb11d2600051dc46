-- Every attachment of every gp2 volume with the instance's environment and the IOPS to keep.
WITH inv AS (SELECT DISTINCT * FROM inventory), env AS (
    SELECT resource_id AS instance_id,
           min(lower(list_filter(tags, lambda t: t.key = 'Environment')[1].value)) AS environment
    FROM inv WHERE resource_type = 'instance' GROUP BY resource_id
), att AS (
    SELECT volume_id, size_gb, iops, unnest(attachments).instance_id AS instance_id
    FROM disk_volumes WHERE volume_type = 'gp2'
)
SELECT a.volume_id, a.instance_id, e.environment, a.size_gb, CASE WHEN a.iops >= 3000 THEN a.iops END AS iops
FROM att a LEFT JOIN env e ON e.instance_id = a.instance_id
