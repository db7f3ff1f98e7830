-- Items sharing workspace, kind and name (DuckDB dialect).
WITH g AS (
  SELECT WorkspaceId, ItemKind, ItemName, list_sort(list_distinct(list(ItemId))) AS item_ids
  FROM item_extract WHERE ItemName IS NOT NULL GROUP BY ALL HAVING count(DISTINCT ItemId) > 1),
w AS (SELECT DISTINCT ItemId, "Date", OperationName, sum_CU, sum_duration FROM usage_extract),
m AS (SELECT g.WorkspaceId, g.ItemKind, g.ItemName, unnest(g.item_ids) AS ItemId FROM g),
cu AS (SELECT m.WorkspaceId, m.ItemKind, m.ItemName, sum(w.sum_CU) AS cu FROM m JOIN w ON w.ItemId = m.ItemId GROUP BY ALL)
SELECT g.WorkspaceId, g.ItemKind, g.ItemName, g.item_ids, coalesce(cu.cu, 0) AS cu_seconds
FROM g LEFT JOIN cu ON cu.WorkspaceId = g.WorkspaceId AND cu.ItemKind = g.ItemKind AND cu.ItemName = g.ItemName
