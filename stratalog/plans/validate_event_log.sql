-- Every log row with the first problem found, or null.
SELECT bucketname, key, version, eventname, eventtime, sequencer,
       CASE WHEN key = '' THEN 'empty_key'
            WHEN version IS NULL THEN 'missing_version'
            WHEN sequencer IS NOT NULL AND sequencer <> '' AND NOT regexp_full_match(sequencer, '[0-9A-Fa-f]+')
                 THEN 'bad_sequencer'
            WHEN NOT starts_with(eventname, 'Object ') THEN 'unknown_event'
       END AS reason
FROM object_events
