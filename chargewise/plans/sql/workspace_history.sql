-- Workspace validity intervals (DuckDB dialect).
WITH o AS (
  SELECT *, lag(WorkspaceKey) OVER w AS pk, lag(WorkspaceName) OVER w AS pn, lag(PremiumCapacityId) OVER w AS pc,
         lag(WorkspaceProvisionState) OVER w AS ps, row_number() OVER w AS n
  FROM workspace_extract WINDOW w AS (PARTITION BY WorkspaceId ORDER BY extracted_at)),
s AS (
  SELECT * FROM o WHERE n = 1 OR pk IS DISTINCT FROM WorkspaceKey OR pn IS DISTINCT FROM WorkspaceName
                     OR pc IS DISTINCT FROM PremiumCapacityId OR ps IS DISTINCT FROM WorkspaceProvisionState),
latest AS (
  SELECT DISTINCT WorkspaceId FROM workspace_extract
  WHERE CAST(timezone('UTC', extracted_at) AS DATE) =
        (SELECT max(CAST(timezone('UTC', extracted_at) AS DATE)) FROM workspace_extract))
SELECT WorkspaceId, extracted_at AS valid_from, WorkspaceKey, WorkspaceName, PremiumCapacityId, WorkspaceProvisionState,
       lead(extracted_at) OVER (PARTITION BY WorkspaceId ORDER BY extracted_at) AS valid_to,
       WorkspaceId IN (SELECT WorkspaceId FROM latest) AS in_latest
FROM s
