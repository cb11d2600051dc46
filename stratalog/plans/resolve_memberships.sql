-- Every directory user name resolved to its user id and membership in grp-000001.
WITH inv AS (SELECT DISTINCT * FROM inventory), users AS (
    SELECT CASE WHEN json_valid(config) THEN json_extract_string(config, '$.username') END AS username,
           min(CASE WHEN json_valid(config) THEN json_extract_string(config, '$.user_id') END) AS user_id
    FROM inv WHERE resource_type = 'directory_user'
      AND CASE WHEN json_valid(config) THEN json_extract_string(config, '$.username') END IS NOT NULL
    GROUP BY 1
), members AS (
    SELECT CASE WHEN json_valid(config) THEN json_extract_string(config, '$.user_id') END AS user_id,
           min({'m': CASE WHEN json_valid(config) THEN json_extract_string(config, '$.membership_id') END,
                's': CASE WHEN json_valid(config) THEN json_extract_string(config, '$.store_id') END}) AS mm
    FROM inv WHERE resource_type = 'group_membership'
      AND CASE WHEN json_valid(config) THEN json_extract_string(config, '$.group_id') END = 'grp-000001'
    GROUP BY 1
)
SELECT u.username, u.user_id, m.mm.m AS membership_id, m.mm.s || '/' || m.mm.m AS import_id,
       CASE WHEN u.user_id IS NULL THEN 'no_user' WHEN m.mm IS NULL THEN 'no_membership' ELSE 'ok' END AS status
FROM users u LEFT JOIN members m ON m.user_id = u.user_id
