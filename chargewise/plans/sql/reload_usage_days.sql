-- Usage fact rows of the 7 latest metered days, recomputed from every row landed by R (the latest landing).
WITH b AS (SELECT max(landed_at) AS r FROM usage_extract),
landed AS (SELECT u.* FROM usage_extract u, b WHERE u.landed_at <= b.r),
days AS (SELECT DISTINCT CAST("Date" AS DATE) AS d FROM landed ORDER BY d DESC LIMIT 7),
w AS (SELECT DISTINCT ItemId, "Date", OperationName, sum_CU, sum_duration FROM landed
      WHERE CAST("Date" AS DATE) IN (SELECT d FROM days)),
g AS (SELECT i.WorkspaceName, i.ItemKind, i.ItemName, i.capacityId, i.WorkspaceId, CAST(w."Date" AS DATE) AS "Date",
             w.OperationName, sum(w.sum_CU) AS sum_CU, sum(w.sum_duration) AS sum_duration
      FROM w LEFT JOIN item_extract i ON i.ItemId = w.ItemId GROUP BY ALL)
SELECT *, lower(regexp_replace(OperationName, '[^a-zA-Z]', '', 'g')) AS OperationName_cleaned,
       concat_ws('-', capacityId, WorkspaceId) AS CapacityWorkspaceKey
FROM g WHERE sum_CU IS NOT NULL OR sum_duration IS NOT NULL
