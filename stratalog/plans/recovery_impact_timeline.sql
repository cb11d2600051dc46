-- A separate recovery plan for every full hour between the log's first and last event, counted by action.
WITH ev AS (
    SELECT DISTINCT bucketname, key, coalesce(version, 'null') AS version, eventname, eventtime,
           ltrim(upper(coalesce(sequencer, '')), '0') AS seq
    FROM object_events WHERE key <> ''
), states AS (
    SELECT bucketname, key, eventtime, list(DISTINCT version) AS versions, count(DISTINCT (version, eventname)) AS n,
           max(eventname) AS eventname, bool_or(eventname = 'Object Created') AS live
    FROM (SELECT *, rank() OVER (PARTITION BY bucketname, key, eventtime ORDER BY length(seq) DESC, seq DESC) AS r FROM ev)
    WHERE r = 1 GROUP BY ALL
), now AS (
    SELECT bucketname, key, max(eventtime) AS changed, arg_max(versions, eventtime) AS versions, arg_max(live, eventtime) AS live
    FROM states GROUP BY ALL
), hours AS (
    SELECT unnest(generate_series(
        date_trunc('hour', min(eventtime) + INTERVAL 1 HOUR - INTERVAL 1 MICROSECOND), date_trunc('hour', max(eventtime)),
        INTERVAL 1 HOUR)) AS t
    FROM object_events
), held AS (
    SELECT *, lead(eventtime) OVER (PARTITION BY bucketname, key ORDER BY eventtime) AS until FROM states
), actions AS (
    SELECT h.t, CASE WHEN s.n > 1 THEN 'conflict'
                     WHEN s.eventname <> 'Object Deleted'
                     THEN CASE WHEN NOT list_contains(n.versions, s.versions[1]) THEN 'restore' END
                     WHEN n.live THEN 'delete' END AS action
    FROM hours h JOIN now n ON n.changed > h.t
    LEFT JOIN held s ON s.bucketname = n.bucketname AND s.key = n.key AND s.eventtime <= h.t AND s.until > h.t
)
SELECT h.t AS recovery_time, count(*) FILTER (WHERE action = 'restore') AS restores,
       count(*) FILTER (WHERE action = 'delete') AS deletes, count(*) FILTER (WHERE action = 'conflict') AS conflicts
FROM hours h LEFT JOIN actions a ON a.t = h.t GROUP BY h.t
