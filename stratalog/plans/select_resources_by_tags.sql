-- Instances, images and batch jobs tagged Environment prod, Prod or PROD.
WITH inv AS (SELECT DISTINCT * FROM inventory)
SELECT arn, resource_type, regexp_extract(arn, '[^:]*$') AS name
FROM inv
WHERE resource_type IN ('instance', 'image', 'batch_job')
  AND len(list_filter(tags, lambda t: t.key = 'Environment' AND t.value IN ('prod', 'Prod', 'PROD'))) > 0
