-- Parameters anywhere whose value is exactly 'cobalt'.
WITH inv AS (SELECT DISTINCT * FROM inventory)
SELECT DISTINCT CASE WHEN json_valid(config) THEN json_extract_string(config, '$.name') END AS name,
       CASE WHEN json_valid(config) THEN json_extract_string(config, '$.value') END AS value, account_id, region
FROM inv
WHERE resource_type = 'parameter' AND CASE WHEN json_valid(config) THEN json_extract_string(config, '$.value') END = 'cobalt'
