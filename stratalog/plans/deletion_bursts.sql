-- Runs of deletions by one address with gaps of an hour at most.
WITH del AS (
    SELECT DISTINCT sourceipaddress, bucketname, key, version, eventtime, sequencer
    FROM object_events WHERE eventname = 'Object Deleted'
), marked AS (
    SELECT *, coalesce(eventtime - lag(eventtime) OVER (PARTITION BY sourceipaddress ORDER BY eventtime)
                       > INTERVAL 1 HOUR, true) AS starts
    FROM del
), runs AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY sourceipaddress ORDER BY eventtime
                                     RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
    FROM marked
)
SELECT sourceipaddress, min(eventtime) AS started_at, max(eventtime) AS ended_at, count(*) AS deletions,
       count(DISTINCT (bucketname, key)) AS objects, count(DISTINCT bucketname) AS buckets
FROM runs GROUP BY sourceipaddress, run
