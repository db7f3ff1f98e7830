-- over model_views
, names AS (
  SELECT w.CapacityWorkspaceKey, w.WorkspaceName, c.CapacityName
  FROM (SELECT DISTINCT CapacityWorkspaceKey, WorkspaceName, PremiumCapacityId FROM W) w
  LEFT JOIN (SELECT DISTINCT capacityId, CapacityName FROM C) c ON c.capacityId = w.PremiumCapacityId)
SELECT n.CapacityName, n.WorkspaceName, u."Date", sum(u.sum_CU) AS cu_seconds, sum(u.sum_duration) AS duration_seconds,
       count(DISTINCT CASE WHEN u.ItemKind IS NOT NULL AND u.ItemName IS NOT NULL
                           THEN u.ItemKind || chr(31) || u.ItemName END) AS items,
       count(*) AS fact_rows
FROM U u LEFT JOIN names n ON n.CapacityWorkspaceKey = u.CapacityWorkspaceKey
GROUP BY ALL
