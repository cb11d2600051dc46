-- The last event of every object over the whole stream.
SELECT bucketname, key, version, eventname, eventtime, sequencer
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY bucketname, key
        ORDER BY eventtime DESC,
                 length(ltrim(upper(coalesce(sequencer, '')), '0')) DESC,
                 ltrim(upper(coalesce(sequencer, '')), '0') DESC,
                 version DESC NULLS LAST, eventname DESC, sequencer DESC) AS rn
    FROM object_events)
WHERE rn = 1
