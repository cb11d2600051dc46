-- Events whose first delivery came more than an hour after they happened.
SELECT * FROM (
    SELECT bucketname, key, version, eventname, eventtime, sequencer, min(ingested_at) AS ingested_at,
           CAST(floor((epoch_us(min(ingested_at)) - epoch_us(eventtime)) / 1000000.0) AS BIGINT) AS delay_seconds
    FROM object_events
    GROUP BY bucketname, key, version, eventname, eventtime, sequencer)
WHERE delay_seconds > 3600
