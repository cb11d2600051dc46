-- Undo changes from addresses that start with 10.20.30. since 2026-03-15, keep all others.
WITH ev AS (
    SELECT bucketname, key, version, eventname, suspect,
           dense_rank() OVER (PARTITION BY bucketname, key
                              ORDER BY eventtime, length(seq), seq, version, eventname = 'Object Deleted') AS place
    FROM (SELECT *, ltrim(upper(coalesce(sequencer, '')), '0') AS seq,
                 coalesce(starts_with(sourceipaddress, '10.20.30.'), false)
                 AND eventtime >= TIMESTAMPTZ '2026-03-15 00:00:00+00' AS suspect
          FROM (SELECT * REPLACE (coalesce(version, 'null') AS version) FROM object_events))
    WHERE key <> '' AND eventname IN ('Object Created', 'Object Deleted')
), good AS (
    SELECT bucketname, key, max(place) AS last, coalesce(max(place) FILTER (WHERE NOT suspect), 0) AS kept FROM ev GROUP BY ALL
), decided AS (
    SELECT g.bucketname, g.key, w.version,
           CASE WHEN w.eventname = 'Object Created'
                THEN CASE WHEN EXISTS (SELECT 1 FROM ev x WHERE x.bucketname = g.bucketname AND x.key = g.key
                                       AND x.version = w.version AND x.place > g.kept) THEN 'lost' ELSE 'restore' END
                WHEN l.eventname = 'Object Created' THEN 'delete' END AS action
    FROM good g
    JOIN (SELECT DISTINCT bucketname, key, place, eventname FROM ev) l
      ON l.bucketname = g.bucketname AND l.key = g.key AND l.place = g.last
    LEFT JOIN (SELECT DISTINCT bucketname, key, place, eventname, version FROM ev) w
      ON w.bucketname = g.bucketname AND w.key = g.key AND w.place = g.kept
    WHERE g.last > g.kept
)
SELECT bucketname, key, action, CASE WHEN action = 'restore' THEN version END AS version FROM decided WHERE action IS NOT NULL
