-- One row per event with the source address and arrival time of its first delivery.
SELECT bucketname, key, version, eventname, eventtime, sequencer,
       first(sourceipaddress ORDER BY ingested_at, sourceipaddress NULLS LAST) AS sourceipaddress,
       min(ingested_at) AS ingested_at
FROM object_events
GROUP BY bucketname, key, version, eventname, eventtime, sequencer
