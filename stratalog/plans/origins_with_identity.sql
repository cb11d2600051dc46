-- One row per behaviour targeting an origin that has an access identity.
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
)
SELECT * FROM owi
