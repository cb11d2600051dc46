-- Objects deleted at or before 2026-03-20T00:00:00Z and created after it, or created with no event by then.
SELECT DISTINCT bucketname, key FROM object_events o
WHERE (EXISTS (SELECT 1 FROM object_events d WHERE d.bucketname = o.bucketname AND d.key = o.key
               AND d.eventname = 'Object Deleted' AND d.eventtime <= TIMESTAMPTZ '2026-03-20 00:00:00+00')
       AND EXISTS (SELECT 1 FROM object_events c WHERE c.bucketname = o.bucketname AND c.key = o.key
               AND c.eventname = 'Object Created' AND c.eventtime > TIMESTAMPTZ '2026-03-20 00:00:00+00'))
   OR (o.eventname = 'Object Created'
       AND NOT EXISTS (SELECT 1 FROM object_events b WHERE b.bucketname = o.bucketname AND b.key = o.key
               AND b.eventtime <= TIMESTAMPTZ '2026-03-20 00:00:00+00'))
