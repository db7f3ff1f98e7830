-- Workspace rows of the latest extract day with their capacity-workspace key.
SELECT WorkspaceId, WorkspaceKey, WorkspaceName, PremiumCapacityId, WorkspaceProvisionState,
       concat_ws('-', PremiumCapacityId, WorkspaceId) AS CapacityWorkspaceKey
FROM workspace_extract
WHERE CAST(timezone('UTC', extracted_at) AS DATE) =
      (SELECT max(CAST(timezone('UTC', extracted_at) AS DATE)) FROM workspace_extract)
