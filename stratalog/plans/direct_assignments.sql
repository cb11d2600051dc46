-- Assignments in ps-Admin, ps-PowerUser or ps-Billing made directly to users.
WITH inv AS (SELECT DISTINCT * FROM inventory)
SELECT DISTINCT CASE WHEN json_valid(config) THEN json_extract_string(config, '$.account_id') END AS account_id,
       CASE WHEN json_valid(config) THEN json_extract_string(config, '$.permission_set') END AS permission_set,
       CASE WHEN json_valid(config) THEN json_extract_string(config, '$.principal_id') END AS principal_id
FROM inv
WHERE resource_type = 'sso_assignment'
  AND CASE WHEN json_valid(config) THEN json_extract_string(config, '$.permission_set') END IN ('ps-Admin', 'ps-PowerUser', 'ps-Billing')
  AND CASE WHEN json_valid(config) THEN json_extract_string(config, '$.principal_type') END = 'USER'
