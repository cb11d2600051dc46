-- The whole log when no bucket is included or excluded.
SELECT bucketname, key, version, eventname, eventtime, sequencer, sourceipaddress, ingested_at
FROM object_events
