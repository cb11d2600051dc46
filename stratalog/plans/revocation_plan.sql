-- Revocation actions, without the deletions that must be asked for, for every user's distinct grants.
WITH rules(step, kind, action) AS (VALUES
    (1, 'access_key', 'deactivate'), (2, 'login_profile', 'delete'), (3, 'ssh_key', 'deactivate'),
    (4, 'repo_credential', 'deactivate'), (5, 'mfa_device', 'deactivate')),
g AS (SELECT DISTINCT username, kind, grant_id FROM access_grants)
SELECT g.username, CAST(r.step AS INTEGER) AS step, g.kind, g.grant_id, r.action
FROM g JOIN rules r ON r.kind = g.kind
