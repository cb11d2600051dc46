-- Every newest source item, plus newest destination items whose key the source lacks.
WITH src AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY tenant_id, sku ORDER BY line_no DESC) AS rn FROM item_source) WHERE rn = 1), dst AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY tenant_id, sku ORDER BY line_no DESC) AS rn FROM item_target) WHERE rn = 1)
SELECT tenant_id, sku, line_no, quantity, unit_price, label, updated, CAST(NULL AS VARCHAR) AS warehouse,
       'source' AS origin
FROM src
UNION ALL
SELECT tenant_id, sku, line_no, quantity, unit_price, label, CAST(NULL AS VARCHAR), warehouse, 'target'
FROM dst d WHERE NOT EXISTS (SELECT 1 FROM src s WHERE s.tenant_id = d.tenant_id AND s.sku = d.sku)
