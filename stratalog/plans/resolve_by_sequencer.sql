-- State at 2026-03-20T00:00:00Z kept at the highest sequencer per object, one row per (version, eventname).
WITH at_t AS (
    SELECT bucketname, key, coalesce(version, 'null') AS version, eventname, sequencer,
           ltrim(upper(coalesce(sequencer, '')), '0') AS h
    FROM (SELECT *, max(eventtime) OVER (PARTITION BY bucketname, key) AS latest
          FROM object_events WHERE eventtime <= TIMESTAMPTZ '2026-03-20 00:00:00+00')
    WHERE eventtime = latest
), top AS (
    SELECT * FROM (SELECT *, rank() OVER (PARTITION BY bucketname, key ORDER BY length(h) DESC, h DESC) AS r
                   FROM at_t) WHERE r = 1
), resolved AS (
    SELECT bucketname, key, version, eventname, max(sequencer) AS sequencer
    FROM top GROUP BY bucketname, key, version, eventname
)
SELECT bucketname, key, version, eventname, sequencer FROM resolved
