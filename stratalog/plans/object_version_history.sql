-- When each version was its object's current one.
WITH ev AS (
    SELECT bucketname, key, coalesce(version, 'null') AS version, eventname = 'Object Deleted' AS deleted, eventtime,
           ltrim(upper(coalesce(sequencer, '')), '0') AS seq
    FROM object_events WHERE eventname IN ('Object Created', 'Object Deleted')
), last AS (
    SELECT * FROM ev
    QUALIFY row_number() OVER (PARTITION BY bucketname, key, eventtime
                               ORDER BY length(seq) DESC, seq DESC, version DESC, deleted DESC) = 1
)
SELECT bucketname, key, version, valid_from, valid_to, ended_by FROM (
    SELECT *, eventtime AS valid_from, lead(eventtime) OVER w AS valid_to,
           CASE lead(deleted) OVER w WHEN true THEN 'delete' WHEN false THEN 'overwrite' END AS ended_by
    FROM last WINDOW w AS (PARTITION BY bucketname, key ORDER BY eventtime))
WHERE NOT deleted
