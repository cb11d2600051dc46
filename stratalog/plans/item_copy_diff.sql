-- What the copy would do to each item key.
WITH src AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY tenant_id, sku ORDER BY line_no DESC) AS rn FROM item_source) WHERE rn = 1), dst AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY tenant_id, sku ORDER BY line_no DESC) AS rn FROM item_target) WHERE rn = 1)
SELECT coalesce(s.tenant_id, d.tenant_id) AS tenant_id, coalesce(s.sku, d.sku) AS sku,
       CASE WHEN d.sku IS NULL THEN 'insert'
            WHEN s.sku IS NULL THEN 'keep'
            WHEN s.quantity IS NOT DISTINCT FROM d.quantity AND s.unit_price IS NOT DISTINCT FROM d.unit_price
                 AND s.label IS NOT DISTINCT FROM d.label THEN 'unchanged'
            ELSE 'replace' END AS outcome
FROM src s FULL OUTER JOIN dst d ON s.tenant_id = d.tenant_id AND s.sku = d.sku
