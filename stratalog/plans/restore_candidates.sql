-- Rows live at 2026-03-20T00:00:00Z whose version is not among the object's current versions.
WITH at_t AS (
    SELECT bucketname, key, coalesce(version, 'null') AS version, eventname, sequencer
    FROM (SELECT *, max(eventtime) OVER (PARTITION BY bucketname, key) AS latest
          FROM object_events WHERE eventtime <= TIMESTAMPTZ '2026-03-20 00:00:00+00')
    WHERE eventtime = latest
), now_t AS (
    SELECT bucketname, key, coalesce(version, 'null') AS version
    FROM (SELECT *, max(eventtime) OVER (PARTITION BY bucketname, key) AS latest FROM object_events)
    WHERE eventtime = latest
)
SELECT DISTINCT a.bucketname, a.key, a.version, a.sequencer
FROM at_t a
WHERE a.key <> '' AND a.eventname <> 'Object Deleted'
  AND NOT EXISTS (SELECT 1 FROM now_t n WHERE n.bucketname = a.bucketname AND n.key = a.key
                  AND n.version = a.version)
