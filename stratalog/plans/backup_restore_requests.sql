-- Restore options of the newest COMPLETED point in vault 'default' of every resource in restore_targets.
WITH cfg AS (
    SELECT arn, CASE WHEN json_valid(config) THEN config::JSON END AS c
    FROM (SELECT DISTINCT arn, config FROM inventory WHERE resource_type = 'recovery_point')
), chosen AS (
    SELECT arn, c->>'resource_name' AS source_resource, c->>'resource_type' AS kind, c->>'role_arn' AS role_arn,
           coalesce(try_cast(c->'is_encrypted' AS BOOLEAN), false) AS enc, c->>'key_arn' AS key_arn
    FROM cfg WHERE c->>'vault' = 'default' AND c->>'status' = 'COMPLETED'
    QUALIFY row_number() OVER (PARTITION BY c->>'resource_name'
                               ORDER BY try_strptime(c->>'created', '%Y-%m-%dT%H:%M:%SZ') DESC NULLS LAST, arn) = 1
), points AS (
    SELECT p.*, t.d, CASE WHEN enc AND key_arn IN (SELECT key_arn FROM encryption_keys WHERE key_manager = 'CUSTOMER')
                          THEN key_arn END AS k
    FROM (SELECT source_resource, arg_max(dst_resource, line_no) AS d FROM restore_targets GROUP BY ALL) t
    JOIN chosen p USING (source_resource)
), options AS (
    SELECT *, unnest(CASE kind
        WHEN 'DynamoDB' THEN [{'o': 'targetTableName', 'v': d}, {'o': 'kmsMasterKeyArn', 'v': k},
                              {'o': 'encryptionType', 'v': CASE WHEN enc THEN 'KMS' ELSE 'Default' END}]
        WHEN 'EFS' THEN [{'o': 'newFileSystem', 'v': 'false'}, {'o': 'file-system-id', 'v': d},
                         {'o': 'Encrypted', 'v': enc::VARCHAR}, {'o': 'KmsKeyId', 'v': k}]
        WHEN 'S3' THEN [{'o': 'DestinationBucketName', 'v': d}, {'o': 'NewBucket', 'v': 'false'},
                        {'o': 'CreationToken', 'v': 'bucket-restore'}, {'o': 'Encrypted', 'v': enc::VARCHAR},
                        {'o': 'EncryptionType', 'v': CASE WHEN enc AND k IS NULL THEN 'SSE-S3' WHEN enc THEN 'SSE-KMS' END},
                        {'o': 'KMSKey', 'v': k}] END) AS x
    FROM points
)
SELECT source_resource, arn AS recovery_point_arn, role_arn, x.o AS option, x.v AS value FROM options WHERE x.v IS NOT NULL
