-- The JSON round trip of the whole log: null versions become 'null', everything else unchanged.
SELECT bucketname, key, coalesce(version, 'null') AS version, eventname, eventtime, sequencer, sourceipaddress
FROM object_events
