-- Log rows after 2026-03-20 and, per object, those of its latest second before.
SELECT * EXCLUDE (latest) FROM (
    SELECT *, max(eventtime) FILTER (WHERE eventtime <= TIMESTAMPTZ '2026-03-20 00:00:00+00')
              OVER (PARTITION BY bucketname, key) AS latest
    FROM object_events)
WHERE eventtime > TIMESTAMPTZ '2026-03-20 00:00:00+00' OR eventtime = latest
