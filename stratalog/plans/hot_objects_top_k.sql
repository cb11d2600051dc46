-- The 100 objects with the most distinct events, ties by bucket then key.
WITH events AS (
    SELECT DISTINCT bucketname, key, version, eventname, eventtime, sequencer FROM object_events
), counted AS (
    SELECT bucketname, key, count(*) AS events FROM events GROUP BY bucketname, key
), ranked AS (
    SELECT bucketname, key, events,
           CAST(row_number() OVER (ORDER BY events DESC, bucketname, key) AS INTEGER) AS rank
    FROM counted
)
SELECT * FROM ranked WHERE rank <= 100
