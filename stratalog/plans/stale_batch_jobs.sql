-- Suspended batch jobs created strictly before 2026-03-15 00:00 UTC.
WITH inv AS (SELECT DISTINCT * FROM inventory), jobs AS (
    SELECT resource_id AS job_id, account_id, region,
           CASE WHEN json_valid(config) THEN json_extract_string(config, '$.status') END AS status,
           CASE WHEN json_valid(config) THEN try_strptime(json_extract_string(config, '$.creation_time'), '%Y-%m-%dT%H:%M:%SZ') END AS creation_time
    FROM inv WHERE resource_type = 'batch_job'
)
SELECT job_id, account_id, region, creation_time FROM jobs
WHERE status = 'Suspended' AND creation_time < TIMESTAMP '2026-03-15 00:00:00'
