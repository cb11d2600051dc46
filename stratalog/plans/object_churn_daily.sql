-- Distinct events per bucket and UTC day by kind, and keys touched.
WITH events AS (
    SELECT DISTINCT bucketname, key, version, eventname, eventtime, sequencer FROM object_events
)
SELECT bucketname, CAST(eventtime AT TIME ZONE 'UTC' AS DATE) AS day,
       count(*) FILTER (WHERE eventname = 'Object Created') AS created,
       count(*) FILTER (WHERE eventname = 'Object Deleted') AS deleted,
       count(*) FILTER (WHERE eventname NOT IN ('Object Created', 'Object Deleted')) AS other,
       count(DISTINCT key) AS objects
FROM events
GROUP BY ALL
