-- over model_views
, chosen AS (SELECT * FROM C WHERE region IN ('north-a')),
  keys AS (SELECT DISTINCT CapacityWorkspaceKey FROM W WHERE PremiumCapacityId IN (SELECT capacityId FROM chosen))
SELECT 'usage' AS fact, count(*) AS fact_rows, coalesce(sum(sum_CU), 0) AS total FROM U
WHERE CapacityWorkspaceKey IN (SELECT CapacityWorkspaceKey FROM keys)
UNION ALL
SELECT 'storage' AS fact, count(*) AS fact_rows, coalesce(sum(StaticStorageInGb), 0) AS total FROM S
WHERE CapacityWorkspaceKey IN (SELECT CapacityWorkspaceKey FROM keys)
UNION ALL
SELECT 'billing' AS fact, count(*) AS fact_rows, coalesce(sum(PreTaxCost), 0) AS total FROM B
WHERE ResourceName IN (SELECT CapacityName FROM chosen)
