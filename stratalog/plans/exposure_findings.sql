-- The first finding per origin behaviour: wildcard policy action, PUT/DELETE allowed, or no trusted viewers.
WITH o AS (SELECT d.id AS distribution_id, d.aliases, d.behaviors, unnest(d.origins) AS o FROM distributions d),
b AS (
    SELECT distribution_id, aliases, o, unnest(behaviors) AS b,
           CAST(generate_subscripts(behaviors, 1) - 1 AS INTEGER) AS behavior_index
    FROM o WHERE o.access_identity IS NOT NULL AND o.access_identity <> ''
), owi AS (
    SELECT distribution_id, o.id AS origin_id, split_part(o.domain, '.', 1) AS bucket, aliases, behavior_index,
           b.allowed_methods AS allowed_methods, b.trusted_signers AS trusted_signers,
           b.trusted_key_groups AS trusted_key_groups
    FROM b WHERE b.target_origin_id = o.id
), findings AS (
    SELECT w.distribution_id, w.origin_id, w.bucket, w.behavior_index,
           CASE WHEN coalesce(CASE WHEN json_valid(bk.policy) THEN (
                    SELECT bool_or(contains(CAST(json_extract(s, '$.Action') AS VARCHAR), '*'))
                    FROM (SELECT unnest(CASE WHEN json_type(bk.policy, '$.Statement') = 'ARRAY'
                                             THEN json_extract(bk.policy, '$.Statement[*]')
                                             ELSE [json_extract(bk.policy, '$.Statement')] END) AS s)) END, false)
                    THEN 'insecure_policy'
                WHEN list_contains(coalesce(w.allowed_methods, []), 'PUT')
                     OR list_contains(coalesce(w.allowed_methods, []), 'DELETE') THEN 'insecure_method'
                WHEN NOT (coalesce(w.trusted_signers, false) OR coalesce(w.trusted_key_groups, false))
                    THEN 'insecure_access_viewer'
           END AS finding
    FROM owi w LEFT JOIN buckets bk ON bk.name = w.bucket
)
SELECT * FROM findings WHERE finding IS NOT NULL
