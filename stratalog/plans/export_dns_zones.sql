-- The zone lines read back from the per-zone text files.
WITH inv AS (SELECT DISTINCT * FROM inventory), sets AS (
    SELECT CASE WHEN json_valid(config) THEN json_extract_string(config, '$.zone') END AS zone,
           CASE WHEN json_valid(config) THEN json_extract_string(config, '$.name') END AS name,
           CASE WHEN json_valid(config) THEN json_extract_string(config, '$.type') END AS type,
           coalesce(CASE WHEN json_valid(config) THEN try_cast(json_extract(config, '$.ttl') AS BIGINT) END, 300) AS ttl,
           coalesce(CASE WHEN json_valid(config) THEN try_cast(json_extract(config, '$.values') AS VARCHAR[]) END, []) AS vals,
           CASE WHEN json_valid(config) THEN json_extract_string(config, '$.alias_target') END AS alias_target
    FROM inv WHERE resource_type = 'dns_record_set'
), targets AS (
    SELECT zone, name, type, ttl,
           list_concat(vals, CASE WHEN alias_target IS NOT NULL THEN [alias_target || ' ; Alias'] ELSE [] END) AS t
    FROM sets
), lines AS (
    SELECT zone, name, type, CAST(generate_subscripts(t, 1) - 1 AS INTEGER) AS position,
           concat_ws(chr(9), name, CAST(ttl AS VARCHAR) || 's', 'IN', type, unnest(t)) AS line
    FROM targets
)
SELECT zone, line FROM lines
