-- Recovery plan at 2026-03-20T00:00:00Z over all buckets, conflicts reported, deletes kept.
WITH ev AS (
    SELECT bucketname, key, coalesce(version, 'null') AS version, eventname, eventtime,
           ltrim(upper(coalesce(sequencer, '')), '0') AS seqhex
    FROM object_events
    WHERE key <> ''
),
obj AS (
    SELECT bucketname, key,
           max(eventtime) FILTER (WHERE eventtime <= TIMESTAMPTZ '2026-03-20 00:00:00+00') AS t_at,
           max(eventtime) AS t_now
    FROM ev GROUP BY bucketname, key
    HAVING max(eventtime) > TIMESTAMPTZ '2026-03-20 00:00:00+00'
),
ranked AS (
    SELECT e.bucketname, e.key, e.version, e.eventname,
           CASE WHEN e.eventtime = o.t_now THEN 'now' ELSE 'at' END AS side,
           rank() OVER (PARTITION BY e.bucketname, e.key, e.eventtime
                        ORDER BY length(e.seqhex) DESC, e.seqhex DESC) AS r
    FROM ev e JOIN obj o ON e.bucketname = o.bucketname AND e.key = o.key
                        AND (e.eventtime = o.t_at OR e.eventtime = o.t_now)
),
top AS (SELECT DISTINCT bucketname, key, version, eventname, side FROM ranked WHERE r = 1),
a AS (
    SELECT bucketname, key, count(*) AS n, max(version) AS v, max(eventname) AS e
    FROM top WHERE side = 'at' GROUP BY bucketname, key
),
decided AS (
    SELECT o.bucketname, o.key,
           CASE
             WHEN a.n > 1 THEN 'conflict'
             WHEN a.n = 1 AND a.e <> 'Object Deleted' AND NOT EXISTS (
                  SELECT 1 FROM top c WHERE c.side = 'now' AND c.bucketname = o.bucketname
                    AND c.key = o.key AND c.version = a.v) THEN 'restore'
             WHEN (a.n IS NULL OR a.e = 'Object Deleted') AND EXISTS (
                  SELECT 1 FROM top c WHERE c.side = 'now' AND c.bucketname = o.bucketname
                    AND c.key = o.key AND c.eventname = 'Object Created') THEN 'delete'
           END AS action,
           a.v AS v
    FROM obj o LEFT JOIN a ON a.bucketname = o.bucketname AND a.key = o.key
)
SELECT bucketname, key, action, CASE WHEN action = 'restore' THEN v END AS version
FROM decided WHERE action IS NOT NULL
