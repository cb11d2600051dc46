-- Decoded, non-empty, distinct objects of the repair key list.
WITH requested AS (
    SELECT DISTINCT bucketname, url_decode(key) AS key FROM repair_keys
    WHERE bucketname IS NOT NULL AND bucketname <> '' AND key IS NOT NULL AND url_decode(key) <> ''
)
SELECT * FROM requested
