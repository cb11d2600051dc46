-- Buckets with versioning Enabled whose lower-cased name has no website/src/source.
SELECT name, account_id, region FROM buckets
WHERE versioning_status = 'Enabled' AND NOT contains(lower(name), 'website')
  AND NOT contains(lower(name), 'src') AND NOT contains(lower(name), 'source')
