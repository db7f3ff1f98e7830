-- over model_views
, rb AS (
  SELECT max(t) AS r, CAST(timezone('UTC', max(t)) AS DATE) AS t FROM (
    SELECT max(extracted_at) AS t FROM capacity_extract UNION ALL SELECT max(extracted_at) FROM workspace_extract
    UNION ALL SELECT max(landed_at) FROM usage_extract UNION ALL SELECT max(landed_at) FROM storage_extract
    UNION ALL SELECT max(pulled_at) FROM billing_lines)),
cap AS (SELECT c.* FROM capacity_extract c, rb b WHERE c.extracted_at <= b.r),
cap_latest AS (SELECT * FROM cap WHERE CAST(timezone('UTC', extracted_at) AS DATE) =
                                       (SELECT max(CAST(timezone('UTC', extracted_at) AS DATE)) FROM cap)),
ws AS (SELECT w.* FROM workspace_extract w, rb b WHERE w.extracted_at <= b.r),
ws_latest AS (SELECT * FROM ws WHERE CAST(timezone('UTC', extracted_at) AS DATE) =
                                     (SELECT max(CAST(timezone('UTC', extracted_at) AS DATE)) FROM ws)),
uw AS (SELECT DISTINCT u.ItemId, u."Date", u.OperationName, u.sum_CU, u.sum_duration FROM usage_extract u, rb b
       WHERE u.landed_at <= b.r AND CAST(u."Date" AS DATE) > b.t - 30 AND CAST(u."Date" AS DATE) <= b.t - 1),
ug AS (SELECT i.WorkspaceName, i.ItemKind, i.ItemName, i.capacityId, i.WorkspaceId, CAST(uw."Date" AS DATE) AS "Date",
              uw.OperationName, sum(uw.sum_CU) AS sum_CU, sum(uw.sum_duration) AS sum_duration
       FROM uw LEFT JOIN item_extract i ON i.ItemId = uw.ItemId GROUP BY ALL
       HAVING sum(uw.sum_CU) IS NOT NULL OR sum(uw.sum_duration) IS NOT NULL),
sr AS (SELECT DISTINCT s.WorkspaceId, s.PremiumCapacityId, s.WorkloadKind, s.WorkloadOperationKey, s.OperationName,
              s."Date", s.UtilizationGb, s.StaticStorageInGb
       FROM storage_extract s, rb b
       WHERE s.landed_at <= b.r AND CAST(s."Date" AS DATE) > b.t - 30 AND CAST(s."Date" AS DATE) <= b.t - 1),
sg AS (SELECT g.*, n.WorkspaceName FROM (
         SELECT WorkspaceId, PremiumCapacityId, WorkloadKind, WorkloadOperationKey, OperationName,
                CAST("Date" AS DATE) AS "Date", sum(UtilizationGb) AS u, sum(StaticStorageInGb) AS st
         FROM sr GROUP BY ALL HAVING sum(UtilizationGb) IS NOT NULL OR sum(StaticStorageInGb) IS NOT NULL) g
       LEFT JOIN (SELECT DISTINCT WorkspaceId, WorkspaceName FROM ws_latest) n ON n.WorkspaceId = g.WorkspaceId),
bw AS (SELECT bd.* FROM billing_days bd, rb b WHERE bd.day IS NOT NULL AND bd.pulled_at <= b.r
         AND lower(bd.ResourceType) = 'example.analytics/capacities' AND bd.day >= b.t - 19 AND bd.day <= b.t),
bc AS (SELECT DISTINCT w.* FROM bw w JOIN (SELECT SubscriptionId, day, max(pulled_at) AS latest FROM bw GROUP BY ALL) m
         ON m.SubscriptionId = w.SubscriptionId AND m.day = w.day AND w.pulled_at = m.latest),
bg AS (SELECT day, ResourceId, Meter, ResourceGuid, MeterSubCategory, Currency FROM bc GROUP BY ALL)
SELECT 'mapping' AS table_name, 'overwrite' AS mode, count(*) AS rows_written FROM M
UNION ALL SELECT 'meters', 'overwrite', count(*) FROM (SELECT DISTINCT billing_meter_cleaned, billing_meter FROM M)
UNION ALL SELECT 'calendar', 'overwrite', 365
UNION ALL SELECT 'capacities', 'overwrite', count(*) FROM cap_latest
UNION ALL SELECT 'workspaces', 'overwrite', count(*) FROM ws_latest
UNION ALL SELECT 'usage_fact', 'append', count(*) FROM ug
UNION ALL SELECT 'storage_fact', 'append', count(*) FROM sg
UNION ALL SELECT 'billing_fact', 'append', count(*) FROM bg
