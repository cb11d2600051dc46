-- Every log row at its object's latest eventtime not after 2026-03-20T00:00:00Z.
SELECT e.bucketname, e.key, e.version, e.eventname, e.eventtime, e.sequencer
FROM object_events e
WHERE e.eventtime <= TIMESTAMPTZ '2026-03-20 00:00:00+00'
  AND e.eventtime = (SELECT max(x.eventtime) FROM object_events x
                     WHERE x.bucketname = e.bucketname AND x.key = e.key AND x.eventtime <= TIMESTAMPTZ '2026-03-20 00:00:00+00')
