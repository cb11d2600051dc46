-- Objects deleted, or newly created, since 2026-03-20T00:00:00Z.
WITH ordered AS (
    SELECT *, length(ltrim(upper(coalesce(sequencer, '')), '0')) AS hl,
              ltrim(upper(coalesce(sequencer, '')), '0') AS h
    FROM object_events
), now_e AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY bucketname, key
                   ORDER BY eventtime DESC, hl DESC, h DESC, version DESC NULLS LAST, eventname DESC) AS rn
                   FROM ordered) WHERE rn = 1
), at_e AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY bucketname, key
                   ORDER BY eventtime DESC, hl DESC, h DESC, version DESC NULLS LAST, eventname DESC) AS rn
                   FROM ordered WHERE eventtime <= TIMESTAMPTZ '2026-03-20 00:00:00+00') WHERE rn = 1
)
SELECT n.bucketname, n.key, 'DELETED_SINCE_SNAPSHOT' AS status
FROM now_e n JOIN at_e a ON a.bucketname = n.bucketname AND a.key = n.key
WHERE a.eventname = 'Object Created' AND n.eventname = 'Object Deleted' AND n.eventtime > TIMESTAMPTZ '2026-03-20 00:00:00+00'
UNION ALL
SELECT n.bucketname, n.key, 'NEWLY_CREATED_SINCE_SNAPSHOT'
FROM now_e n LEFT JOIN at_e a ON a.bucketname = n.bucketname AND a.key = n.key
WHERE n.eventname = 'Object Created' AND n.eventtime > TIMESTAMPTZ '2026-03-20 00:00:00+00'
  AND (a.key IS NULL OR a.eventname = 'Object Deleted')
