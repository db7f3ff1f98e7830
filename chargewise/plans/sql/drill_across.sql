-- over model_views
, keys AS (SELECT DISTINCT w.CapacityWorkspaceKey, w.PremiumCapacityId AS capacityId FROM W w
           WHERE EXISTS (SELECT 1 FROM C c WHERE c.capacityId = w.PremiumCapacityId)),
  cu AS (SELECT u."Date", k.capacityId, sum(u.sum_CU) / 3600 AS cu_hours
         FROM U u JOIN keys k ON k.CapacityWorkspaceKey = u.CapacityWorkspaceKey GROUP BY ALL),
  gb AS (SELECT s."Date", k.capacityId, sum(s.StaticStorageInGb) AS static_gb
         FROM S s JOIN keys k ON k.CapacityWorkspaceKey = s.CapacityWorkspaceKey GROUP BY ALL),
  names AS (SELECT DISTINCT capacityId, CapacityName FROM C),
  bc AS (SELECT b.UsageDate AS "Date", n.capacityId, sum(b.PreTaxCost) AS billed_cost
         FROM B b JOIN names n ON n.CapacityName = b.ResourceName GROUP BY ALL),
  k2 AS (SELECT "Date", capacityId FROM cu UNION SELECT "Date", capacityId FROM gb
         UNION SELECT "Date", capacityId FROM bc)
SELECT k2."Date", k2.capacityId, (SELECT min(n.CapacityName) FROM names n WHERE n.capacityId = k2.capacityId)
         AS CapacityName, cu.cu_hours, gb.static_gb, bc.billed_cost
FROM k2 LEFT JOIN cu ON cu."Date" = k2."Date" AND cu.capacityId = k2.capacityId
LEFT JOIN gb ON gb."Date" = k2."Date" AND gb.capacityId = k2.capacityId
LEFT JOIN bc ON bc."Date" = k2."Date" AND bc.capacityId = k2.capacityId
