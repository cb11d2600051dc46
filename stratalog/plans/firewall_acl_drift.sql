-- Distributions whose firewall ACL is not acl-0.
SELECT id, web_acl_id AS old_value, 'acl-0' AS new_value FROM distributions
WHERE web_acl_id IS DISTINCT FROM 'acl-0'
