-- Usage fact after a metering load at R1 = R2 - 7 days from an empty store and another at R2, the latest
-- arrival among the metering extracts; each run appends finished days after the stored mark.
WITH b AS (
  SELECT max(t) AS r2, max(t) - INTERVAL 7 DAY AS r1 FROM (
    SELECT max(extracted_at) AS t FROM capacity_extract UNION ALL SELECT max(extracted_at) FROM workspace_extract
    UNION ALL SELECT max(landed_at) FROM usage_extract UNION ALL SELECT max(landed_at) FROM storage_extract)),
bt AS (SELECT r1, r2, CAST(timezone('UTC', r1) AS DATE) AS t1, CAST(timezone('UTC', r2) AS DATE) AS t2 FROM b),
w1 AS (SELECT DISTINCT u.ItemId, u."Date", u.OperationName, u.sum_CU, u.sum_duration FROM usage_extract u, bt
       WHERE u.landed_at <= bt.r1 AND CAST(u."Date" AS DATE) > bt.t1 - 30 AND CAST(u."Date" AS DATE) <= bt.t1 - 1),
g1 AS (SELECT i.WorkspaceName, i.ItemKind, i.ItemName, i.capacityId, i.WorkspaceId, CAST(w1."Date" AS DATE) AS "Date",
              w1.OperationName, sum(w1.sum_CU) AS sum_CU, sum(w1.sum_duration) AS sum_duration
       FROM w1 LEFT JOIN item_extract i ON i.ItemId = w1.ItemId GROUP BY ALL
       HAVING sum(w1.sum_CU) IS NOT NULL OR sum(w1.sum_duration) IS NOT NULL),
mark AS (SELECT coalesce((SELECT max("Date") FROM g1), (SELECT t2 - 30 FROM bt)) AS m),
w2 AS (SELECT DISTINCT u.ItemId, u."Date", u.OperationName, u.sum_CU, u.sum_duration FROM usage_extract u, bt, mark
       WHERE u.landed_at <= bt.r2 AND CAST(u."Date" AS DATE) > mark.m AND CAST(u."Date" AS DATE) <= bt.t2 - 1),
g2 AS (SELECT i.WorkspaceName, i.ItemKind, i.ItemName, i.capacityId, i.WorkspaceId, CAST(w2."Date" AS DATE) AS "Date",
              w2.OperationName, sum(w2.sum_CU) AS sum_CU, sum(w2.sum_duration) AS sum_duration
       FROM w2 LEFT JOIN item_extract i ON i.ItemId = w2.ItemId GROUP BY ALL
       HAVING sum(w2.sum_CU) IS NOT NULL OR sum(w2.sum_duration) IS NOT NULL)
SELECT *, lower(regexp_replace(OperationName, '[^a-zA-Z]', '', 'g')) AS OperationName_cleaned,
       concat_ws('-', capacityId, WorkspaceId) AS CapacityWorkspaceKey
FROM (SELECT * FROM g1 UNION ALL SELECT * FROM g2)
