-- Storage rows a first load appends at the latest landing instant R: days after date(R) - 30 through date(R) - 1.
WITH b AS (SELECT max(landed_at) AS r, CAST(timezone('UTC', max(landed_at)) AS DATE) AS t FROM storage_extract),
ws AS (SELECT e.* FROM workspace_extract e, b WHERE e.extracted_at <= b.r),
names AS (SELECT DISTINCT WorkspaceId, WorkspaceName FROM ws
          WHERE CAST(timezone('UTC', extracted_at) AS DATE) = (SELECT max(CAST(timezone('UTC', extracted_at) AS DATE)) FROM ws)),
rows AS (SELECT DISTINCT s.WorkspaceId, s.PremiumCapacityId, s.WorkloadKind, s.WorkloadOperationKey, s.OperationName,
                s."Date", s.UtilizationGb, s.StaticStorageInGb
         FROM storage_extract s, b
         WHERE s.landed_at <= b.r AND CAST(s."Date" AS DATE) > b.t - 30 AND CAST(s."Date" AS DATE) <= b.t - 1),
g AS (SELECT WorkspaceId, PremiumCapacityId, WorkloadKind, WorkloadOperationKey, OperationName,
             CAST("Date" AS DATE) AS "Date", sum(UtilizationGb) AS UtilizationInGb, sum(StaticStorageInGb) AS StaticStorageInGb
      FROM rows GROUP BY ALL)
SELECT g.WorkspaceId, g.PremiumCapacityId, g.WorkloadKind, g.WorkloadOperationKey, g.OperationName, g."Date",
       g.UtilizationInGb, g.StaticStorageInGb, lower(regexp_replace(g.OperationName, '[^a-zA-Z]', '', 'g')) AS OperationName_cleaned,
       n.WorkspaceName, concat_ws('-', g.PremiumCapacityId, g.WorkspaceId) AS CapacityWorkspaceKey
FROM g LEFT JOIN names n ON n.WorkspaceId = g.WorkspaceId
WHERE g.UtilizationInGb IS NOT NULL OR g.StaticStorageInGb IS NOT NULL
