-- Catalogued items without usage (DuckDB dialect).
SELECT ItemId, WorkspaceId, WorkspaceName, ItemKind, ItemName FROM item_extract i
WHERE NOT EXISTS (SELECT 1 FROM usage_extract u WHERE u.ItemId = i.ItemId)
