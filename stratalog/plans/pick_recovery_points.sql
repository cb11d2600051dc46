-- For every resource with a recovery point, the newest COMPLETED point in daily-vault (ties by smallest ARN).
WITH inv AS (SELECT DISTINCT * FROM inventory), rp AS (
    SELECT arn,
           CASE WHEN json_valid(config) THEN json_extract_string(config, '$.vault') END AS vault,
           CASE WHEN json_valid(config) THEN json_extract_string(config, '$.resource_name') END AS resource_name,
           CASE WHEN json_valid(config) THEN json_extract_string(config, '$.resource_type') END AS resource_type,
           CASE WHEN json_valid(config) THEN json_extract_string(config, '$.status') END AS status,
           CASE WHEN json_valid(config) THEN json_extract_string(config, '$.role_arn') END AS role_arn,
           CASE WHEN json_valid(config) THEN try_cast(json_extract(config, '$.is_encrypted') AS BOOLEAN) END AS is_encrypted,
           CASE WHEN json_valid(config) THEN json_extract_string(config, '$.key_arn') END AS key_arn,
           CASE WHEN json_valid(config) THEN try_strptime(json_extract_string(config, '$.created'), '%Y-%m-%dT%H:%M:%SZ') END AS created
    FROM inv WHERE resource_type = 'recovery_point'
), mapping AS (
    SELECT DISTINCT resource_name AS source_resource, resource_name || '-restored' AS dst_resource
    FROM rp WHERE resource_name IS NOT NULL
), chosen AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY resource_name ORDER BY created DESC NULLS LAST, arn) AS rn
        FROM rp WHERE vault = 'daily-vault' AND status = 'COMPLETED')
    WHERE rn = 1
)
SELECT m.source_resource, m.dst_resource, c.arn AS recovery_point_arn, c.resource_type, c.role_arn,
       CASE WHEN c.is_encrypted THEN c.key_arn END AS key_arn,
       CASE WHEN c.arn IS NULL THEN 'no_recovery_point'
            WHEN coalesce(c.resource_type IN ('S3', 'DynamoDB', 'EFS'), false) THEN 'ok'
            ELSE 'unsupported_type' END AS status
FROM mapping m LEFT JOIN chosen c ON c.resource_name = m.source_resource
