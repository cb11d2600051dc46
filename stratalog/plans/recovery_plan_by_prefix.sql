-- Recovery plan at 2026-03-20T00:00:00Z with the first folder of each key.
WITH ev AS (
    SELECT bucketname, key, coalesce(version, 'null') AS version, eventname, eventtime,
           ltrim(upper(coalesce(sequencer, '')), '0') AS seq
    FROM object_events WHERE key <> ''
), top AS (
    SELECT DISTINCT bucketname, key, version, eventname, side FROM (
        SELECT *, rank() OVER (PARTITION BY bucketname, key, side ORDER BY eventtime DESC, length(seq) DESC, seq DESC) AS r
        FROM (SELECT *, 'now' AS side FROM ev
              UNION ALL SELECT *, 'at' FROM ev WHERE eventtime <= TIMESTAMPTZ '2026-03-20 00:00:00+00'))
    WHERE r = 1
), changed AS (
    SELECT DISTINCT bucketname, key FROM ev WHERE eventtime > TIMESTAMPTZ '2026-03-20 00:00:00+00'
), decided AS (
    SELECT c.bucketname, c.key, max(a.version) AS v, max(n.live) AS live,
           CASE WHEN count(a.version) > 1 THEN 'conflict'
                WHEN count(a.version) = 1 AND max(a.eventname) <> 'Object Deleted'
                THEN CASE WHEN NOT bool_or(list_contains(n.versions, a.version)) THEN 'restore' END
                WHEN bool_or(n.live) THEN 'delete' END AS action
    FROM changed c
    JOIN (SELECT bucketname, key, list(version) AS versions, bool_or(eventname = 'Object Created') AS live
          FROM top WHERE side = 'now' GROUP BY ALL) n USING (bucketname, key)
    LEFT JOIN (SELECT * FROM top WHERE side = 'at') a USING (bucketname, key)
    GROUP BY ALL
)
SELECT bucketname, substring(key, 1, instr(key, '/')) AS prefix, key, action, CASE WHEN action = 'restore' THEN v END AS version
FROM decided WHERE action IS NOT NULL
