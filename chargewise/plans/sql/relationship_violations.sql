-- over model_views
, meters AS (SELECT DISTINCT billing_meter_cleaned, billing_meter FROM M),
  links AS (
  SELECT 'usage_mapping' AS relationship, OperationName_cleaned AS many_key FROM U
  UNION ALL SELECT 'storage_mapping', OperationName_cleaned FROM S
  UNION ALL SELECT 'mapping_meters', billing_meter_cleaned FROM M
  UNION ALL SELECT 'billing_meters', Meter_cleaned FROM B
  UNION ALL SELECT 'billing_capacities', ResourceName FROM B
  UNION ALL SELECT 'usage_workspaces', CapacityWorkspaceKey FROM U
  UNION ALL SELECT 'storage_workspaces', CapacityWorkspaceKey FROM S
  UNION ALL SELECT 'workspaces_capacities', PremiumCapacityId FROM W),
  ones AS (
  SELECT 'usage_mapping' AS relationship, operation_cleaned AS one_key FROM M
  UNION ALL SELECT 'storage_mapping', operation_cleaned FROM M
  UNION ALL SELECT 'mapping_meters', billing_meter_cleaned FROM meters
  UNION ALL SELECT 'billing_meters', billing_meter_cleaned FROM meters
  UNION ALL SELECT 'billing_capacities', CapacityName FROM C
  UNION ALL SELECT 'usage_workspaces', CapacityWorkspaceKey FROM W
  UNION ALL SELECT 'storage_workspaces', CapacityWorkspaceKey FROM W
  UNION ALL SELECT 'workspaces_capacities', capacityId FROM C)
SELECT l.relationship, 'orphan' AS kind, l.many_key AS key_value, count(*) AS "rows" FROM links l
WHERE NOT EXISTS (SELECT 1 FROM ones o WHERE o.relationship = l.relationship AND o.one_key = l.many_key)
GROUP BY ALL
UNION ALL
SELECT relationship, 'duplicate' AS kind, one_key AS key_value, count(*) AS "rows" FROM ones
WHERE one_key IS NOT NULL GROUP BY ALL HAVING count(*) > 1
