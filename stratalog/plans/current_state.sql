-- Every log row at its object's latest eventtime.
SELECT bucketname, key, version, eventname, eventtime, sequencer
FROM (SELECT *, max(eventtime) OVER (PARTITION BY bucketname, key) AS latest FROM object_events)
WHERE eventtime = latest
