-- over model_views
, ops AS (SELECT lower(regexp_replace('Notebook Run', '[^a-zA-Z]', '', 'g')) AS k),
  meters AS (SELECT DISTINCT billing_meter_cleaned FROM M WHERE operation_cleaned IN (SELECT k FROM ops)),
  keys AS (SELECT DISTINCT CapacityWorkspaceKey FROM U WHERE OperationName_cleaned IN (SELECT k FROM ops)),
  hosts AS (SELECT DISTINCT PremiumCapacityId FROM W WHERE CapacityWorkspaceKey IN (SELECT CapacityWorkspaceKey FROM keys)),
  names AS (SELECT DISTINCT CapacityName FROM C WHERE capacityId IN (SELECT PremiumCapacityId FROM hosts))
SELECT * FROM B WHERE Meter_cleaned IN (SELECT billing_meter_cleaned FROM meters)
                  AND ResourceName IN (SELECT CapacityName FROM names)
