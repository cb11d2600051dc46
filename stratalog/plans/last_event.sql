-- One event per object at or before 2026-03-20T00:00:00Z: greatest time, then sequencer as a hex number, then version.
SELECT bucketname, key, version, eventname, eventtime, sequencer
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY bucketname, key
        ORDER BY eventtime DESC,
                 length(ltrim(upper(coalesce(sequencer, '')), '0')) DESC,
                 ltrim(upper(coalesce(sequencer, '')), '0') DESC,
                 version DESC NULLS LAST,
                 eventname DESC, sequencer DESC) AS rn
    FROM object_events WHERE eventtime <= TIMESTAMPTZ '2026-03-20 00:00:00+00')
WHERE rn = 1
