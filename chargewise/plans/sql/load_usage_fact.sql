-- Usage rows a first load appends at the latest landing instant R: days after date(R) - 30 through date(R) - 1.
WITH b AS (SELECT max(landed_at) AS r, CAST(timezone('UTC', max(landed_at)) AS DATE) AS t FROM usage_extract),
w AS (SELECT DISTINCT u.ItemId, u."Date", u.OperationName, u.sum_CU, u.sum_duration FROM usage_extract u, b
      WHERE u.landed_at <= b.r AND CAST(u."Date" AS DATE) > b.t - 30 AND CAST(u."Date" AS DATE) <= b.t - 1),
g AS (SELECT i.WorkspaceName, i.ItemKind, i.ItemName, i.capacityId, i.WorkspaceId, CAST(w."Date" AS DATE) AS "Date",
             w.OperationName, sum(w.sum_CU) AS sum_CU, sum(w.sum_duration) AS sum_duration
      FROM w LEFT JOIN item_extract i ON i.ItemId = w.ItemId GROUP BY ALL)
SELECT *, lower(regexp_replace(OperationName, '[^a-zA-Z]', '', 'g')) AS OperationName_cleaned,
       concat_ws('-', capacityId, WorkspaceId) AS CapacityWorkspaceKey
FROM g WHERE sum_CU IS NOT NULL OR sum_duration IS NOT NULL
