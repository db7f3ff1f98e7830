-- over model_views
, ids AS (SELECT DISTINCT CapacityWorkspaceKey, WorkspaceId FROM W),
rows_ AS (
  SELECT CAST(year("Date") AS INTEGER) AS y, CAST(month("Date") AS INTEGER) AS m, region, CapacityName AS c, link_workspace AS w,
         billing_meter_cleaned AS b, contribution AS cc, NULL AS sc, ids.WorkspaceId AS id
  FROM UP JOIN ids USING (CapacityWorkspaceKey)
  UNION ALL
  SELECT CAST(year("Date") AS INTEGER), CAST(month("Date") AS INTEGER), region, CapacityName, link_workspace, billing_meter_cleaned,
         NULL, contribution, ids.WorkspaceId
  FROM SPR JOIN ids USING (CapacityWorkspaceKey)),
levels AS (
  SELECT 0 AS level, NULL AS y, NULL AS m, NULL AS region, NULL AS c, NULL AS w, NULL AS b, sum(cc) AS cc, sum(sc) AS sc, count(DISTINCT id) AS n
  FROM rows_ HAVING count(*) > 0
  UNION ALL SELECT 1, y, m, NULL, NULL, NULL, NULL, sum(cc), sum(sc), count(DISTINCT id) FROM rows_ GROUP BY y, m
  UNION ALL SELECT 2, y, m, region, NULL, NULL, NULL, sum(cc), sum(sc), count(DISTINCT id) FROM rows_ GROUP BY y, m, region
  UNION ALL SELECT 3, y, m, region, c, NULL, NULL, sum(cc), sum(sc), count(DISTINCT id) FROM rows_ GROUP BY y, m, region, c
  UNION ALL SELECT 4, y, m, region, c, w, NULL, sum(cc), sum(sc), count(DISTINCT id) FROM rows_ GROUP BY y, m, region, c, w
  UNION ALL SELECT 5, y, m, region, c, w, b, sum(cc), sum(sc), count(DISTINCT id) FROM rows_ GROUP BY y, m, region, c, w, b)
SELECT level, y AS "Year", m AS "Month", region, c AS CapacityName, w AS WorkspaceName, b AS billing_meter_cleaned,
       coalesce(cc, 0) AS compute_cost, coalesce(sc, 0) AS storage_cost, coalesce(cc, 0) + coalesce(sc, 0) AS total_cost, n AS workspaces
FROM levels
